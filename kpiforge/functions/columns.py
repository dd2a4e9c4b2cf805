"""Column-level helpers: text cleanup, dates, safe arithmetic, JSON fields and rounding.

Everything here returns a :class:`pyspark.sql.Column` built from Spark
built-ins, so expressions stay in whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

MICROS_PER_DAY = 86_400_000_000


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ws(c) -> Column:
    """Strip white space (spaces, tabs, line breaks) from both ends; NULL stays NULL."""
    return F.regexp_replace(col(c), r"^\s+|\s+$", "")


def title_case(c) -> Column:
    """Upper-case the first letter of each run of letters and lower-case the rest.

    A letter after any non-letter (space, hyphen, apostrophe, digit) starts a
    new word, as in Python's ``str.title``; Spark's ``initcap`` only splits on
    spaces.
    """
    runs = F.regexp_extract_all(col(c), F.lit(r"(\p{L}+|\P{L}+)"), 1)
    return F.when(col(c).isNull(), F.lit(None).cast("string")).otherwise(
        F.array_join(F.transform(runs, lambda r: F.initcap(r)), ""))


def strip_chars(c, chars: str) -> Column:
    """Remove any of ``chars`` from both ends (like Python ``str.strip(chars)``)."""
    return F.btrim(col(c), F.lit(chars))


def safe_div(num, den) -> Column:
    """num / den, NULL when the denominator is zero or NULL."""
    return F.try_divide(col(num), col(den))


def pct(num, den, digits: int | None = 2) -> Column:
    """100 * num / den rounded half away from zero; NULL on a zero denominator."""
    value = F.try_divide(col(num).cast("double") * F.lit(100.0), col(den).cast("double"))
    return F.round(value, digits) if digits is not None else value


def pct_or_zero(num, den, digits: int = 2) -> Column:
    """Like :func:`pct` but 0 when the denominator is zero."""
    return F.coalesce(pct(num, den, digits), F.lit(0.0))


def round2(c) -> Column:
    return F.round(col(c), 2)


def week_start(c) -> Column:
    """Monday on or before the date of ``c``."""
    return F.to_date(F.date_trunc("week", col(c)))


def month_start(c) -> Column:
    """First day of the month of ``c``."""
    return F.trunc(F.to_date(col(c)), "month")


def year_range(c, year: int) -> Column:
    """Half-open range predicate for a calendar year (prunes Parquet row groups)."""
    return (col(c) >= F.lit(f"{year}-01-01 00:00:00").cast("timestamp_ntz")) & (
        col(c) < F.lit(f"{year + 1}-01-01 00:00:00").cast("timestamp_ntz"))


def elapsed_micros(start, end) -> Column:
    return F.timestamp_diff("MICROSECOND", col(start), col(end))


def elapsed_days(start, end, mode: str = "floor") -> Column:
    """Elapsed 24-hour days between two timestamps.

    ``floor`` rounds toward minus infinity, ``trunc`` toward zero and
    ``fraction`` keeps the fractional value.  Calendar-date differences are a
    different measure; use ``datediff`` for those.
    """
    micros = elapsed_micros(start, end)
    if mode == "fraction":
        return micros / F.lit(float(MICROS_PER_DAY))
    if mode == "trunc":
        return F.timestamp_diff("DAY", col(start), col(end))
    if mode == "floor":
        return F.floor(micros / F.lit(float(MICROS_PER_DAY))).cast("long")
    raise ValueError(f"unknown mode {mode!r}")


def parse_ts(c) -> Column:
    """Text 'YYYY-MM-DD HH:MM:SS' to timestamp_ntz; empty or invalid text gives NULL."""
    return F.nullif(trim_ws(c), F.lit("")).try_cast(T.TimestampNTZType())


def parse_date(c, min_year: int | None = None) -> Column:
    """ISO date text to date; invalid text (or a year before ``min_year``) gives NULL."""
    d = F.nullif(trim_ws(c), F.lit("")).try_cast(T.DateType())
    if min_year is not None:
        d = F.when(F.year(d) >= min_year, d)
    return d


def parse_number(c, grouping: str = ", ") -> Column:
    """Remove grouping characters and parse as a whole number; other text gives NULL."""
    cleaned = F.translate(col(c), grouping, "")
    return F.when(cleaned.rlike(r"^[+-]?[0-9]+$"), cleaned.try_cast("long"))


def season(month) -> Column:
    """Dec-Feb winter, Mar-May spring, Jun-Aug summer, otherwise autumn."""
    m = col(month)
    return (F.when(m.isin(12, 1, 2), "winter").when(m.isin(3, 4, 5), "spring")
            .when(m.isin(6, 7, 8), "summer").otherwise("autumn"))


def is_one_json_value(c) -> Column:
    """Whether a text is one JSON value and nothing after it; NULL and invalid text give false.

    JSON readers stop at the end of the first value.  With a second value put behind the text,
    they only reach that one if nothing else stands between.
    """
    pair = F.concat(F.lit("["), col(c), F.lit(',"end"]'))
    return F.coalesce(F.get_json_object(pair, "$[1]") == "end", F.lit(False))


def json_struct(c, fields: list[str]) -> Column:
    """Parse a JSON object once and return a struct of its top-level values as text.

    An absent key or JSON null gives NULL; a payload that does not parse gives
    NULL in every field (the raw text goes to a corrupt-record field that is
    used only to blank the partial parse).
    """
    schema = T.StructType([T.StructField(f, T.StringType()) for f in fields]
                          + [T.StructField("_corrupt", T.StringType())])
    parsed = F.from_json(col(c), schema, {"columnNameOfCorruptRecord": "_corrupt", "mode": "PERMISSIVE"})
    bad = parsed.isNull() | parsed["_corrupt"].isNotNull() | ~is_one_json_value(c)
    return F.struct(*[F.when(~bad, parsed[f]).alias(f) for f in fields])
