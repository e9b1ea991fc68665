"""Session-level helpers: the shared work folder, stored lineage and spread groups."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be a shared file system path set by the deployment.
    Only a local session without the setting gets a fresh private folder, so that
    tests and notebooks work out of the box.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        root = tempfile.mkdtemp(prefix="tickcast-")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, job: str) -> str:
    """A new, unique output folder for one run of ``job`` under the shared root."""
    return f"{checkpoint_root(spark)}/tickcast/{job}/{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write ``df`` once as Parquet to the shared checkpoint folder and return the stored table.

    Later steps read only the columns they need and know the table's size, and a lost executor costs no more than its
    running tasks.
    """
    path = work_dir(df.sparkSession, "steps")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def group_tasks(df: DataFrame, key: str, a_task: int = 50) -> int:
    """Number of tasks that leaves each about ``a_task`` of the groups of ``df`` by ``key``, or fewer. Counts the groups."""
    spark = df.sparkSession
    least = max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism * 4)
    return max(least, -(-df.select(key).distinct().count() // a_task))


def spread_groups(df: DataFrame, key: str, a_task: int = 50, keys_of: DataFrame | None = None) -> DataFrame:
    """Hash-partition ``df`` by ``key`` for work on whole groups, in as many partitions as :func:`group_tasks` tells.

    So a task's memory and time stay the same however many groups there are. They are counted in ``keys_of`` where ``df``
    is costly to work out: a table with the same keys, stored for instance.

    Adaptive execution merges small shuffle partitions, which would put the
    fits of many series into one task; an explicit partition count is kept as
    it is, and the grouped operator that follows reuses this partitioning.
    """
    return df.repartition(group_tasks(df if keys_of is None else keys_of, key, a_task), key)
