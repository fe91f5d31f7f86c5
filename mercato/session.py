"""Session settings and the shared work folder of the jobs."""

from __future__ import annotations

import hashlib
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings the jobs are written for. Time zone does not change any result
# (every wall-clock conversion goes through epoch microseconds), but UTC
# keeps displayed instants readable.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "mercato") -> SparkSession:
    """A local session for tests and timing runs (UI off, no server)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
    )
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    On a cluster this is set by the deployment and is only read here. Where
    it is unset, a folder set with ``setCheckpointDir`` is used, and a local
    session gets a fresh one. A cluster session without either is an error:
    executors would each write to their own disk.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get(
        "spark.checkpoint.dir", None
    )
    configured = configured or spark.sparkContext.getCheckpointDir()
    if not configured:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        configured = tempfile.mkdtemp(prefix="mercato-checkpoint-")
        spark.conf.set("spark.checkpoint.dir", configured)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(configured)
    return configured.rstrip("/")


@contextmanager
def grouping_in_order(spark: SparkSession) -> Iterator[None]:
    """For what runs inside, rows that are already sorted by their group are
    grouped as they come.

    Otherwise Spark hashes them and, with more than a few groups, sorts them again,
    once for partial groups and once for whole ones. Results are the same.
    """
    name = "spark.sql.execution.replaceHashWithSortAgg"
    before = spark.conf.get(name)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)


_RUN_TOKEN = uuid.uuid4().hex[:12]


def work_dir(spark: SparkSession, job: str) -> str:
    """Folder for the tables a job writes, under the shared checkpoint folder.

    One folder per job and per driver process, so that runs never read each
    other's half-written output.
    """
    return f"{ensure_checkpoint_dir(spark)}/mercato-{_RUN_TOKEN}/{job}"


def published_dir(spark: SparkSession, folder: str, name: str) -> str:
    """Lasting place in the warehouse for what a job publishes about the tables
    in ``folder``. Every process finds the same place; it is no checkpoint."""
    source = hashlib.sha256(folder.rstrip("/").encode()).hexdigest()[:16]
    return f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/mercato-{source}/{name}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def raw_path(spark: SparkSession, path: str) -> str:
    """``path`` without scheme and host, escaped as in the paths of scanned files."""
    p, fs = _fs(spark, path)
    return fs.makeQualified(p).toUri().getRawPath()


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on any file system Hadoop can reach."""
    p, fs = _fs(spark, path)
    return bool(fs.exists(p))


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` ([] if it is missing)."""
    p, fs = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def cut_lineage(df):
    """Reliable checkpoint of ``df`` into the shared checkpoint folder, so a
    lost executor never forces its lineage to be recomputed."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
