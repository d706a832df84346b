"""Session-level helpers: table access, the shared work folder and size checks."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from a folder of tables."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs that must cut lineage or persist intermediate tables write there, so
    that the data survives the loss of any executor.  The setting is read from
    the session and never invented here: on a cluster it must point at shared
    storage.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise ValueError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(for example on HDFS or object storage) before running this job"
        )
    return path.rstrip("/")


def new_work_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique path below the shared folder for one job's outputs."""
    return f"{shared_dir(spark)}/loomtext/{name}-{uuid.uuid4().hex[:12]}"


def collect_bounded(df: DataFrame, max_rows: int, what: str) -> list:
    """Collect a small table to the driver after proving its size.

    Used only for fixed-size inputs (vocabularies, dictionaries, classifier
    heads): one row more than ``max_rows`` is fetched, and the job fails
    instead of pulling an unbounded table through the driver.
    """
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"{what} has more than {max_rows} rows; refusing to collect it")
    return rows


def spread_for_python(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Give a CPU-heavy Python stage at least one partition per core.

    A large table arrives in many file splits and is left alone.  A table
    stored as few row groups (one task per group) would run the whole Python
    stage on a handful of cores, so its rows are dealt round-robin first.
    """
    want = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < want:
        return df.repartition(want)
    return df


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the Python workers of the session.

    Operators that run Python in tasks pickle functions by reference, so
    executors must import ``loomtext``.  When it is installed into the
    interpreter's site-packages it already can be; otherwise the package is
    zipped once per application and handed to ``SparkContext.addPyFile``,
    which distributes it like ``spark-submit --py-files``.
    """
    sc = spark.sparkContext
    key = sc.applicationId
    if key in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    if "site-packages" not in package_dir and "dist-packages" not in package_dir:
        parent = os.path.dirname(package_dir)
        archive = os.path.join(tempfile.mkdtemp(prefix="loomtext-py-"), "loomtext.zip")
        with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
            for root, _, files in os.walk(package_dir):
                for name in files:
                    if name.endswith(".py"):
                        full = os.path.join(root, name)
                        zf.write(full, os.path.relpath(full, parent))
        sc.addPyFile(archive)
    _SHIPPED.add(key)


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the shared folder and read it back.

    Cuts the lineage (a lost executor costs a re-read, not a recomputation)
    and lets several consumers share one computation; the written files also
    give the planner exact sizes.
    """
    path = new_work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


# Derived tables up to this many rows are broadcast; larger ones are joined by shuffle.
MAX_BROADCAST_ROWS = 2_000_000


def small_table(df: DataFrame, name: str) -> DataFrame:
    """Materialize a table of one row per label or bucket, and broadcast it when its exact size allows."""
    table = materialize(df, name)
    return F.broadcast(table) if table.count() <= MAX_BROADCAST_ROWS else table
