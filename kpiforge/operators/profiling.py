"""Data profiling and quality checks as single-pass aggregations.

Each profile reads its table once where it can: per-column measures are
computed in one wide ``agg`` and unpivoted into rows afterwards, so the
number of columns never multiplies the number of scans.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kpiforge.functions import columns as C
from kpiforge.operators.joins import join_keys
from kpiforge.operators.ranking import quantiles
from kpiforge.operators.reshape import with_share
from kpiforge.session import materialize

NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC)]


def text_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def null_profile(df: DataFrame) -> DataFrame:
    """Per column: Spark type, rows, NULL count and percentage (empty strings and NaN are values)."""
    fields = df.schema.fields
    one = df.agg(F.count(F.lit(1)).alias("_rows"),
                 *[F.count_if(F.col(f"`{f.name}`").isNull()).alias(f"_n{i}") for i, f in enumerate(fields)])
    rows = one.select("_rows", F.explode(F.array(*[
        F.struct(F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString()).alias("data_type"),
                 F.col(f"_n{i}").alias("nulls")) for i, f in enumerate(fields)])).alias("r"))
    return rows.select("r.column_name", "r.data_type", F.col("_rows").alias("rows"), "r.nulls",
                       C.pct("r.nulls", "_rows").alias("null_pct"))


def _group_value(by: list[str]) -> Column:
    if not by:
        return F.lit(None).cast("string")
    if len(by) == 1:
        return F.col(by[0]).cast("string")
    return F.to_json(F.array(*[F.col(b).cast("string") for b in by]))


def numeric_profile(df: DataFrame, cols: list[str], by: list[str] | tuple = ()) -> DataFrame:
    """Per (group, column): count, mean, std (n-1), min, linear quartiles, max and the group's row share.

    Columns are unpivoted into (column, value) rows so one grouped ranking
    pass yields every quartile.  NaN counts as NULL; NULL groups are a group.
    """
    by = list(by)
    g = df.select(_group_value(by).alias("group_value"), *[F.col(c).cast("double").alias(c) for c in cols])
    long = g.select("group_value", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.nanvl(F.col(c), F.lit(None).cast("double")).alias("v"))
        for c in cols])).alias("r")).select("group_value", "r.column_name", "r.v")
    stats = long.where(F.col("v").isNotNull()).groupBy("group_value", "column_name").agg(
        F.count(F.lit(1)).alias("count"), F.avg("v").alias("mean"), F.stddev_samp("v").alias("std"),
        F.min("v").alias("min"), F.max("v").alias("max"))
    q = quantiles(long, "v", [0.25, 0.5, 0.75], ["group_value", "column_name"])
    qw = q.groupBy("group_value", "column_name").agg(
        *[F.max(F.when(F.col("p") == p, F.col("value"))).alias(n) for n, p in (("q25", .25), ("median", .5), ("q75", .75))])
    shares = with_share(g.groupBy("group_value").agg(F.count(F.lit(1)).alias("_n")), "_n", "group_share_pct", digits=None)
    out = join_keys(join_keys(stats, qw, ["group_value", "column_name"], "left"),
                    shares.select("group_value", "group_share_pct"), ["group_value"], "left")
    return out.select("group_value", "column_name", "count", "mean",
                      F.when(F.col("count") >= 2, F.col("std")).alias("std"), "min", "q25", "median", "q75", "max",
                      "group_share_pct")


def category_profile(df: DataFrame, cols: list[str]) -> DataFrame:
    """Per text column: distinct non-NULL values (exact text) and the sorted values.

    Meant for categorical columns: the distinct values of each column are
    gathered into one array, so the column's cardinality must be modest.
    """
    long = df.select(F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("v"))
                                         for c in cols])).alias("r")).select("r.column_name", "r.v")
    vals = long.where(F.col("v").isNotNull()).distinct()
    return vals.groupBy("column_name").agg(F.count(F.lit(1)).alias("distinct"),
                                           F.sort_array(F.collect_list("v")).alias("values"))


def time_coverage(df: DataFrame, ts: str) -> DataFrame:
    """Rows per calendar month plus whole-table span, distinct weeks and months on every row."""
    time = C.parse_ts(ts) if isinstance(df.schema[ts].dataType, T.StringType) else F.col(ts)
    t = df.select(time.alias("_t")).where(F.col("_t").isNotNull())
    # one pass over the rows into (month, week) cells; months and distinct weeks both come from the cells
    cells = t.groupBy(C.month_start("_t").alias("month"), C.week_start("_t").alias("_w")).agg(
        F.count(F.lit(1)).alias("_rows"), F.min("_t").alias("_cmin"), F.max("_t").alias("_cmax"))
    per_month = cells.groupBy("month").agg(
        F.sum("_rows").alias("rows"), F.min("_cmin").alias("_min"), F.max("_cmax").alias("_max"))
    weeks = cells.select("_w").distinct().agg(F.count(F.lit(1)).alias("distinct_weeks"))
    span = per_month.agg(F.min("_min").alias("min_time"), F.max("_max").alias("max_time"),
                         F.count(F.lit(1)).alias("distinct_months"))
    out = join_keys(join_keys(per_month, span, []), weeks, [])
    return out.select("month", "rows", "min_time", "max_time",
                      C.elapsed_days("min_time", "max_time", "trunc").cast("int").alias("span_days"),
                      "distinct_weeks", "distinct_months")


def duplicate_report(df: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Keys occurring more than once (NULLs equal): the key as a JSON array text, rows and surplus."""
    keys = list(keys or df.columns)
    per = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > 1)
    key_text = F.to_json(F.array(*[F.col(k).cast("string") for k in keys]))
    return per.select(key_text.alias("key_value"), "rows", (F.col("rows") - 1).alias("surplus"))


def integrity_report(tables: dict[str, DataFrame], links: list[tuple[str, str, str, str]]) -> DataFrame:
    """For each (child, column, parent, column): child rows, distinct keys, keys absent from the parent, their rows, and NULL-key rows.

    Every table is scanned once, whatever the number of its keys: their values are counted, as
    text, and stored, and the links only compare these counts.
    """
    columns: dict[str, set[str]] = {}
    for child, child_col, parent, parent_col in links:
        columns.setdefault(child, set()).add(child_col)
        columns.setdefault(parent, set()).add(parent_col)
    counts = None
    for name, keys in columns.items():
        cells = F.explode(F.array(*[F.struct(F.lit(f"{name}.{c}").alias("_c"), F.col(c).cast("string").alias("_k")) for c in sorted(keys)]))
        per = tables[name].select(cells.alias("_p")).groupBy("_p._c", "_p._k").agg(F.count(F.lit(1)).alias("_rows"))
        counts = per if counts is None else counts.unionByName(per)
    counts = materialize(counts)

    named = counts.sparkSession.createDataFrame([(f"{child}.{cc}", f"{parent}.{pc}") for child, cc, parent, pc in links], "child string, parent string")
    children = counts.join(F.broadcast(named), F.col("_c") == F.col("child")).select("child", "parent", "_k", "_rows")  # a row per link
    parents = counts.where(F.col("_k").isNotNull()).select(F.col("_c").alias("parent"), "_k", F.lit(True).alias("_in"))
    orphan = F.col("_k").isNotNull() & F.col("_in").isNull()
    counted = children.join(parents, ["parent", "_k"], "left").groupBy("child", "parent").agg(
        F.sum("_rows").alias("child_rows"), F.count_if(F.col("_k").isNotNull()).alias("child_keys"), F.count_if(orphan).alias("orphan_keys"),
        F.sum(F.when(orphan, F.col("_rows"))).alias("orphan_rows"), F.sum(F.when(F.col("_k").isNull(), F.col("_rows"))).alias("null_rows"))
    return named.join(counted, ["child", "parent"], "left").select("child", "parent", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                                                                                       for c in ("child_rows", "child_keys", "orphan_keys", "orphan_rows", "null_rows")])


def rule_violations(df: DataFrame, table: str, rules: dict[str, Column]) -> DataFrame:
    """Rows breaking each named rule (a rule whose inputs are NULL is not broken), in one pass."""
    one = df.agg(F.count(F.lit(1)).alias("_rows"),
                 *[F.count_if(F.coalesce(cond, F.lit(False))).alias(f"_r{i}") for i, cond in enumerate(rules.values())])
    rows = one.select("_rows", F.explode(F.array(*[F.struct(F.lit(name).alias("rule"), F.col(f"_r{i}").alias("violations"))
                                                   for i, name in enumerate(rules)])).alias("r"))
    return rows.select(F.lit(table).alias("table_name"), "r.rule", "r.violations", F.col("_rows").alias("rows"),
                       C.pct("r.violations", "_rows").alias("pct"))


def id_format_profile(df: DataFrame, table: str, cols: list[str]) -> DataFrame:
    """Rows per id text length for each column; blank or NULL ids get length NULL and are counted."""
    long = df.select(F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("v"))
                                         for c in cols])).alias("r")).select("r.column_name", "r.v")
    blank = F.col("v").isNull() | (C.trim_ws("v") == "")
    per = long.groupBy("column_name", F.when(~blank, F.length("v")).alias("length")).agg(
        F.count(F.lit(1)).alias("rows"))
    blanks = per.groupBy("column_name").agg(F.sum(F.when(F.col("length").isNull(), F.col("rows")).otherwise(0))
                                            .alias("blank_rows"))
    out = per.join(blanks, "column_name")
    return out.select(F.lit(table).alias("table_name"), "column_name", F.col("length").cast("int").alias("length"),
                      "rows", F.col("blank_rows").cast("long").alias("blank_rows"))


def payload_class(c: str, key: str = "os", long_after: int = 1000) -> Column:
    """'null', 'empty', 'invalid', 'no_os', 'long' or 'ok' for a JSON payload; first match wins.

    Only the top-level keys are extracted, which is cheaper than parsing values; JSON that is
    not an object has none.
    """
    keys = F.json_object_keys(F.col(c))
    return (F.when(F.col(c).isNull(), "null").when(~C.is_one_json_value(c), "invalid").when(F.size(keys) == 0, "empty")
            .when(keys.isNull() | ~F.array_contains(keys, key), f"no_{key}").when(F.length(c) > long_after, "long")
            .otherwise("ok"))


def multiplicity_profile(df: DataFrame, entity: str, value: str | None = None) -> DataFrame:
    """How many entities have exactly n rows (or n distinct non-NULL values) and their share."""
    if value is None:
        per = df.groupBy(entity).agg(F.count(F.lit(1)).alias("n"))
    else:
        per = df.groupBy(entity).agg(F.count_distinct(value).alias("n"))
    dist = per.groupBy("n").agg(F.count(F.lit(1)).alias("entities"))
    return with_share(dist, "entities", "share_pct")


def value_counts(df: DataFrame, col: str) -> DataFrame:
    """Rows per distinct non-NULL value (exact text) and share of non-NULL rows (2 places)."""
    per = df.where(F.col(col).isNotNull()).groupBy(F.col(col).cast("string").alias("value")).agg(
        F.count(F.lit(1)).alias("rows"))
    return with_share(per, "rows", "share_pct")


def attrition(steps: list[tuple[str, DataFrame]], job: str) -> DataFrame:
    """Rows before and after each cleaning step; ``steps`` are (name, DataFrame after the step), the first the input."""
    counts = None
    for i, (name, df) in enumerate(steps):
        c = df.agg(F.count(F.lit(1)).alias("_n")).select(F.lit(i).alias("_i"), F.lit(name).alias("step"), "_n")
        counts = c if counts is None else counts.unionByName(c)
    return _removed(counts, job)


def keyed_attrition(df: DataFrame, filters: dict[str, Column], key: list[str], job: str) -> DataFrame:
    """Like :func:`attrition` for rows that pass some filters and are then kept once per key, in one scan.

    Rows that a filter removes are counted before the shuffle; only the others cross it, by key.
    """
    passed, so_far = F.lit(0), F.lit(True)
    for condition in filters.values():
        so_far &= F.coalesce(condition, F.lit(False))
        passed += so_far.cast("int")
    kept = F.col("_passed") == len(filters)
    groups = df.withColumn("_passed", passed).groupBy("_passed", *[F.when(kept, F.col(c)).alias(c) for c in key]).agg(F.count(F.lit(1)).alias("_rows"))
    names = ["input", *filters]
    counted = groups.agg(*[F.coalesce(F.sum(F.when(F.col("_passed") >= i, F.col("_rows"))), F.lit(0)).alias(name) for i, name in enumerate(names)], F.count_if(kept).alias("repeats"))
    cells = F.explode(F.array(*[F.struct(F.lit(i).alias("_i"), F.lit(name).alias("step"), F.col(name).alias("_n")) for i, name in enumerate([*names, "repeats"])]))
    return _removed(counted.select(cells.alias("_s")).select("_s.*"), job)


def _removed(counts: DataFrame, job: str) -> DataFrame:
    """Rows before and after each step from the rows that are left after it (``_i``, ``step``, ``_n``), the first being the input."""
    prev = F.lag("_n").over(Window.orderBy("_i"))
    out = counts.select(F.lit(job).alias("job"), F.col("_i").cast("int").alias("step_no"), "step",
                        prev.alias("rows_before"), F.col("_n").alias("rows_after")).where(F.col("step_no") > 0)
    return out.select("job", "step_no", "step", "rows_before", "rows_after",
                      (F.col("rows_before") - F.col("rows_after")).alias("removed"),
                      C.pct(F.col("rows_before") - F.col("rows_after"), "rows_before").alias("removed_pct"))
