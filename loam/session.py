"""Session helpers: table loading and the shared folder that jobs write to.

Jobs write side tables (quarantines, rejects, stores, models) below the folder
the cluster names in ``spark.checkpoint.dir``. That folder must be shared by
all executors. Only a local session with no such setting gets a private
folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    A local session without the setting gets a fresh folder of its own, which
    is also registered as the checkpoint folder. A cluster session without the
    setting is an error: a machine-local folder is not visible to executors.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        base = tempfile.mkdtemp(prefix="loam-")
        spark.conf.set("spark.checkpoint.dir", base)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/")


def job_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` below the shared folder."""
    return f"{shared_dir(spark)}/loam/{job}/{uuid.uuid4().hex}"


def read_table(spark: SparkSession, data_dir: str, name: str,
               schema: StructType | None = None) -> DataFrame:
    """Read the Parquet table ``name`` from ``data_dir``.

    With ``schema`` the columns and types are fixed up front rather than taken
    from the files.
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, path: str) -> DataFrame:
    """``df`` written once to ``path`` and read back, so that later steps don't compute it again.

    Later steps read only the columns they use, and Spark knows the table's
    size when it chooses a join.
    """
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored_by(df: DataFrame, path: str, key: str) -> DataFrame:
    """Like ``stored``, in as many buckets of ``key`` as shuffles have partitions, so that joins on ``key`` leave these rows in place."""
    spark, table = df.sparkSession, f"{path.rsplit('/', 1)[-1]}_{uuid.uuid4().hex}"
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    df.write.option("compression", "zstd").option("path", path).bucketBy(buckets, key).saveAsTable(table)
    found = spark.table(table)
    # the catalog forgets the table, but its files stay, and so does what ``found`` knows of them
    spark.sql(f"DROP TABLE {table}")
    return found


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Let Spark remove the shuffle files of each query that runs inside as soon as it ends.

    This suits steps that store their results. Otherwise the files stay until
    the driver collects garbage, which may be after the last step.
    """
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared checkpoint folder and cut its lineage."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
