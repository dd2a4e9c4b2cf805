"""Streaming upserts of the cleaned event and purchase tables, and live daily active users.

Sources are the raw tables read as file streams: new files named like the table, or new files
in the table's folder, are new data.  Each micro-batch is cleaned and appended to a log.  When all
new data is in, the rows of the batches that the last version does not hold yet are merged with
that version by key, written as a new version of the table, and published by adding one row to the
list of versions.  Tables whose key holds a time are stored by month: a new version writes only the
months that got rows and shares the folders of all others with the version before.

Nothing is ever overwritten.  A stop at any moment loses no row, a half-written version is never
listed, so no reader sees it, and rows that a restart appends a second time are merged away.
Events may be late by any time.  Offsets live in the stream's checkpoint folder, so a stopped job
resumes where it left off.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from kpiforge.plans import marketplace as M
from kpiforge.session import dataset_slot
from kpiforge.sources import read_table
from kpiforge.sources.tables import SCHEMAS

LINE_KEY = ["order_id", "product_id"]
FILES_PER_BATCH = 1000
#: Stands for the month in the listing of a table that is stored in one piece.
WHOLE = "all"


def _read(spark: SparkSession, path: str) -> DataFrame | None:
    """A Parquet folder, or None if nothing was written there yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None


def _last_version(spark: SparkSession, target: str, table: str) -> Row | None:
    """The folder of each month of the last published version, and the last batch that it holds."""
    versions = _read(spark, f"{target}/{table}/listed")
    return versions and versions.orderBy(F.desc("batch"), F.desc(F.map_values("paths"))).first()


def _stored(spark: SparkSession, version: Row) -> DataFrame:
    return spark.read.parquet(*version["paths"].values())


def read_published(spark: SparkSession, target: str, table: str) -> DataFrame:
    """The last published version of a table that a stream keeps: each key once, whatever the stream is doing."""
    last = _last_version(spark, target, table)
    if last is None:
        raise ValueError(f"{target} holds no published version of {table}")
    return _stored(spark, last)


def _month(time: str) -> Column:
    return F.coalesce(F.date_format(time, "yyyy-MM"), F.lit("none"))


def _publish(rows: DataFrame, target: str, table: str, batch: int, time: str | None = None, kept: dict[str, str] | None = None) -> DataFrame:
    """Write a new version and list it; the listing is one small file that appears at once or not at all.

    With the name of a ``time`` column each month gets a folder, and ``kept`` has those of months that stay as they are.
    """
    spark, path = rows.sparkSession, f"{target}/{table}/versions/{uuid.uuid4().hex}"
    if time is None:
        rows.write.parquet(path)
        paths = {WHOLE: path}
    else:
        rows.withColumn("_month", _month(time)).write.partitionBy("_month").parquet(path)
        months = spark.read.parquet(path).select(F.col("_month").cast("string")).distinct().collect()  # one row a month
        paths = (kept or {}) | {m: f"{path}/_month={m}" for m, in months}
    spark.createDataFrame([(paths, batch)], "paths map<string,string>, batch long").coalesce(1).write.mode("append").parquet(f"{target}/{table}/listed")
    return spark.read.parquet(*paths.values())


def merge_stream(spark: SparkSession, folder: str, name: str, clean: Callable[[DataFrame], DataFrame], merge: Callable[[DataFrame], DataFrame], target: str,
                 table: str, checkpoint: str, files_per_batch: int = FILES_PER_BATCH, time: str | None = None) -> tuple[DataFrame, int]:
    """Merge the cleaned new rows of a raw table into ``table`` under ``target``; return its new version and the last batch in it.

    ``time`` names a date or time column that is part of the key, if there is one: rows of different months then never merge.
    """
    stream = (spark.readStream.schema(SCHEMAS[name]).option("maxFilesPerTrigger", files_per_batch)
              .parquet(f"{folder.rstrip('/')}/{name}*.parquet"))
    log = f"{target}/{table}/log"

    def append(batch: DataFrame, batch_id: int) -> None:
        clean(batch).withColumn("_batch", F.lit(batch_id)).write.mode("append").partitionBy("_batch").parquet(log)

    stream.writeStream.foreachBatch(append).option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()
    rows, last = _read(spark, log), _last_version(spark, target, table)
    if rows is None:  # no data has ever come
        empty = clean(spark.createDataFrame([], SCHEMAS[name]))
        return (_stored(spark, last) if last else _publish(empty, target, table, -1)), -1
    newest = rows.agg(F.max("_batch")).first()[0]
    held = last["batch"] if last else -1
    if newest is None or newest <= held:
        return _stored(spark, last) if last else _publish(rows.drop("_batch"), target, table, -1), held
    fresh = rows.where(F.col("_batch") > held).drop("_batch")
    paths = dict(last["paths"]) if last else {}
    new = {m for m, in fresh.select(_month(time)).distinct().collect()} if time else set()  # one row a month
    touched = [path for month, path in paths.items() if time is None or month in new or month == WHOLE]
    merged = merge(fresh.unionByName(spark.read.parquet(*touched)) if touched else fresh).select(*fresh.columns)
    if time is None:
        return _publish(merged, target, table, newest), newest
    return _publish(merged, target, table, newest, time, {m: path for m, path in paths.items() if path not in touched}), newest


def merge_lines(lines: DataFrame) -> DataFrame:
    """One row per (order, product)."""
    rest = ["user_id", "order_date", *[c for c in lines.columns if c not in (*LINE_KEY, "user_id", "order_date")]]
    return lines.groupBy(*LINE_KEY).agg(F.min(F.struct(*rest)).alias("_line")).select(*LINE_KEY, "_line.*")


def upsert_events(spark: SparkSession, source_dir: str, catalog: DataFrame, target: str, checkpoint: str,
                  year: int = M.REPORT_YEAR, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Stream the raw event log into the table ``events`` (same rows and rules as the batch clean)."""
    return merge_stream(spark, source_dir, "app_events", lambda batch: M.clean_events(batch, catalog, year), M.dedup_events,
                        target, "events", checkpoint, files_per_batch, "event_time")[0]


def upsert_purchases(spark: SparkSession, source_dir: str, catalog: DataFrame, target: str, checkpoint: str,
                     year: int = M.REPORT_YEAR, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Stream raw order lines into the table ``purchases``, one row per (order, product)."""
    return merge_stream(spark, source_dir, "purchases", lambda batch: M.clean_purchases(batch, catalog, year), merge_lines,
                        target, "purchases", checkpoint, files_per_batch)[0]


def live_daily_active(spark: SparkSession, source_dir: str, target: str, checkpoint: str,
                      year: int = M.REPORT_YEAR, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Keep the table ``daily_active``: active users per day, counted from the table ``user_days`` that the event stream is merged into."""
    pairs, batch = merge_stream(spark, source_dir, "app_events", lambda batch: M.user_days(M.activity(batch, year)), DataFrame.distinct,
                                target, "user_days", checkpoint, files_per_batch, "day")
    last = _last_version(spark, target, "daily_active")
    if last and last["batch"] >= batch:
        return _stored(spark, last)
    return _publish(pairs.groupBy("day").agg(F.count(F.lit(1)).alias("active_users")), target, "daily_active", batch)


def _slot(spark: SparkSession, job: str, base_dir: str) -> tuple[str, str]:
    root = dataset_slot(spark, job, base_dir)
    return f"{root}/tables", f"{root}/stream-offsets"


def events_stream_upsert_report(spark: SparkSession, base_dir: str) -> DataFrame:
    target, ckpt = _slot(spark, "events_stream_upsert", base_dir)
    return upsert_events(spark, base_dir, read_table(spark, base_dir, "catalog"), target, ckpt)


def purchases_stream_upsert_report(spark: SparkSession, base_dir: str) -> DataFrame:
    target, ckpt = _slot(spark, "purchases_stream_upsert", base_dir)
    return upsert_purchases(spark, base_dir, read_table(spark, base_dir, "catalog"), target, ckpt)


def live_active_users_report(spark: SparkSession, base_dir: str) -> DataFrame:
    target, ckpt = _slot(spark, "live_active_users", base_dir)
    return live_daily_active(spark, base_dir, target, ckpt)
