"""Session helpers: a tuned local session for tests and tools, and shared folders."""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_CONF = "spark.kpiforge.output.dir"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "kpiforge",
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with adaptive execution and UTC wall-clock time.

    On a cluster pass the cluster master and a shuffle partition count sized to
    the data (roughly input bytes / 128 MB); AQE coalesces small partitions and
    splits skewed join partitions at run time.
    """
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    On a cluster the folder must be on storage every executor can reach and
    is read from the session, never invented.  Only a local-mode session
    without the setting (a laptop, a unit test) gets a fresh folder of its own.
    """
    value = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not value:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; set it to a shared folder")
        value = tempfile.mkdtemp(prefix="kpiforge-ckpt-")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(value)
    return value


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and return a DataFrame reading it.

    Used where a derived table is read by several branches of one plan: the
    lineage is cut, so the branches neither recompute nor copy the input plan,
    and a lost executor re-reads the checkpoint instead of recomputing.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def output_root(spark: SparkSession) -> str:
    """Root folder for written tables: ``spark.kpiforge.output.dir``, else under the checkpoint folder."""
    value = spark.conf.get(OUTPUT_CONF, None)
    if value:
        return value.rstrip("/")
    ckpt = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if ckpt:
        return ckpt.rstrip("/") + "/kpiforge-output"
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/kpiforge-output"


def dataset_slot(spark: SparkSession, job: str, dataset_dir: str, fresh: bool = False) -> str:
    """A stable folder for one job over one dataset, named by its path as given, so reruns land in the same place.

    With ``fresh`` a new unique folder is returned instead, for one-off runs.
    """
    digest = hashlib.sha1(dataset_dir.rstrip("/").encode()).hexdigest()[:12]
    base = f"{output_root(spark)}/{job}/{digest}"
    return f"{base}/{uuid.uuid4().hex}" if fresh else base
