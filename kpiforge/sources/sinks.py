"""Writers for marts, cleaned tables and BI extracts.

Writes overwrite their target, so re-running a job after a failure replaces a
half-written result instead of appending to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                fmt: str = "parquet", replace_partitions_only: bool = False) -> DataFrame:
    """Write ``df`` to ``path`` (overwrite) and return a DataFrame reading it back.

    The whole table is replaced, whatever the session's partition overwrite
    mode; with ``replace_partitions_only`` only the partitions present in
    ``df`` are replaced (for incremental loads).
    """
    mode = "dynamic" if replace_partitions_only else "static"
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", mode).format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return df.sparkSession.read.format(fmt).load(path)


def write_csv_extract(df: DataFrame, path: str, columns: list[str] | None = None) -> DataFrame:
    """Write a narrow header CSV extract (UTF-8, part files) and return it read back as text columns."""
    narrow = df.select(*(columns or df.columns))
    narrow.write.mode("overwrite").option("header", True).option("encoding", "UTF-8").csv(path)
    return read_csv(df.sparkSession, path)


def read_csv(spark: SparkSession, path: str, schema=None, sep: str = ",") -> DataFrame:
    """Read header CSV; with a schema the types are declared, otherwise every column is text."""
    reader = spark.read.option("header", True).option("sep", sep)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)
