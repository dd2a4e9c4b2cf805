"""Row- and column-level cleaning operators used by the load jobs.

All are Column expressions or single projections, so they fuse into the
scan's generated code.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kpiforge.functions import columns as C


def normalize_names(df: DataFrame) -> DataFrame:
    """Trim, lower-case and underscore column names (runs of spaces or dashes become one underscore)."""
    return df.toDF(*[re.sub(r"[\s\-]+", "_", c.strip().lower()) for c in df.columns])


def normalize_text(df: DataFrame, modes: dict[str, str]) -> DataFrame:
    """Trim each named text column, then apply 'lower', 'upper', 'title' or 'keep'; NULL stays NULL."""
    fns = {"lower": F.lower, "upper": F.upper, "title": C.title_case, "keep": lambda c: c}
    return df.withColumns({c: fns[m](C.trim_ws(c)) for c, m in modes.items()})


def fill_defaults(df: DataFrame, defaults: dict[str, object]) -> DataFrame:
    """Replace NULL (and NaN in floating columns) by a per-column placeholder or zero."""
    types = dict(df.dtypes)
    out = {}
    for c, v in defaults.items():
        col = F.col(c)
        if types[c] in ("double", "float"):
            col = F.nanvl(col, F.lit(None).cast(types[c]))
        out[c] = F.coalesce(col, F.lit(v).cast(types[c]))
    return df.withColumns(out)


def rescale_units(df: DataFrame, cols: list[str], factor: int = 1_000_000) -> DataFrame:
    """Multiply amounts given in millions by ``factor`` exactly (decimal arithmetic), as whole units.

    Scaling in floating point and truncating turns 2.01 million into
    2,009,999; going through a decimal keeps it 2,010,000.
    """
    return df.withColumns({c: (F.col(c).cast("decimal(38,6)") * F.lit(factor)).cast("decimal(38,0)").cast("long")
                           for c in cols})


def label_order(c, labels: list[str]) -> Column:
    """Position of a label in a business order (1-based; labels outside the list sort last)."""
    pos = F.array_position(F.array(*[F.lit(v) for v in labels]), F.col(c) if isinstance(c, str) else c)
    return F.when(pos > 0, pos).otherwise(F.lit(len(labels) + 1))


def with_all_labels(df: DataFrame, col: str, labels: list[str]) -> DataFrame:
    """Right-join a label spine so every business label has a row (absent ones with NULL measures)."""
    spine = df.sparkSession.createDataFrame([(v,) for v in labels], f"{col} string")
    return spine.join(df, col, "left").orderBy(label_order(col, labels))


def is_subset(a: DataFrame, b: DataFrame, keys: list[str]) -> DataFrame:
    """One row: whether every key of ``a`` occurs in ``b``, and how many keys do not (anti join)."""
    missing = a.select(*keys).distinct().join(b.select(*keys).distinct(), keys, "left_anti")
    return missing.agg(F.count(F.lit(1)).alias("missing_keys")).withColumn(
        "is_subset", F.col("missing_keys") == 0)


def drop_listed(df: DataFrame, listed: DataFrame, keys: list[str]) -> DataFrame:
    """Remove rows whose key was listed for removal (e.g. hand-reviewed duplicates)."""
    return df.join(listed.select(*keys).distinct(), keys, "left_anti")


def impute_midpoint(df: DataFrame, col: str, start: str, end: str) -> DataFrame:
    """Fill a missing date with the midpoint of two others, truncated to the day."""
    half = F.floor(F.datediff(end, start) / 2).cast("int")
    return df.withColumn(col, F.coalesce(F.col(col), F.date_add(start, half)))
