"""Idempotent, restartable upserts of batches into a stored Parquet table.

A stored table lives under one root folder::

    <root>/data/<write-id>/<part>=<value>/*.parquet   immutable files of one merge
    <root>/_log/<seq>/                                 commit record of one merged batch

Merging a batch rewrites only the partitions the batch touches: their current
rows and the batch rows are reduced to one winner per key (the greatest
``order`` struct, so a stored row is replaced only by a row that wins against
it), written to a new data folder, and then a commit record names the batch
and, for each touched partition, the new folder. The commit record is written
last, to a pending folder that is then renamed to the next free number, so a
merge stopped half-way leaves the table as it was and is simply redone after a
restart. The rename fails where another writer took the number first; the merge
is then redone on top of that writer's rows.
Batches whose id is already in the log are skipped, so re-applying a batch
changes nothing. Since the winner of a key does not depend on the order in
which rows arrive, batches can be merged in any order and size.
"""

from __future__ import annotations

import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LOG_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("batch_id", T.StringType()),
        T.StructField("part", T.StringType()),
        T.StructField("data_dir", T.StringType()),
    ]
)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _committed_dirs(spark: SparkSession, root: str) -> list[str]:
    fs, log = _fs(spark, f"{root}/_log")
    if not fs.exists(log):
        return []
    jvm = spark.sparkContext._jvm
    out = []
    for status in fs.listStatus(log):
        d = status.getPath()
        if status.isDirectory() and fs.exists(jvm.org.apache.hadoop.fs.Path(d, "_SUCCESS")):
            out.append(d.toString())
    return out


def _take_name(spark: SparkSession, folder: str, name: str) -> bool:
    """Rename ``folder`` to ``name`` unless that exists, in one step of the file system; False if it does."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    source, target = hadoop.Path(folder), hadoop.Path(name)
    keep = spark.sparkContext._gateway.new_array(getattr(hadoop, "Options$Rename"), 0)
    files = hadoop.FileContext.getFileContext(source.toUri(), spark.sparkContext._jsc.hadoopConfiguration())
    try:
        files.rename(source, target, keep)
    except Py4JJavaError:
        if files.util().exists(target):
            return False
        raise
    return True


def batch_name(spark: SparkSession, checkpoint: str, epoch: int) -> str:
    """Name of a stream's micro-batch that no other stream into the same table shares.

    Epochs start again at 0 with a new checkpoint, so the stream's own id, which its checkpoint keeps, is part of it.
    """
    return f"{spark.read.schema('id string').json(f'{checkpoint}/metadata').first()[0]}-{epoch}"


class StoredTable:
    """A keyed table stored under ``root`` that batches are merged into.

    ``key`` names the unique key, ``order`` the columns whose struct decides
    which of two rows of a key wins, and ``partition`` a string column that
    splits the table into independently rewritten parts.
    """

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, key: list[str], order: list[str], partition: str):
        self.spark, self.root, self.schema = spark, root.rstrip("/"), schema
        self.key, self.order, self.partition = key, order, partition
        # Commit records already known, by commit folder name. A record never changes
        # once its _SUCCESS marker exists, so only folders not seen before are read.
        self._records: dict[str, list[tuple]] = {}

    def log(self) -> list[tuple]:
        """The commit records: one ``(seq, batch_id, part, data_dir)`` per merged batch and touched partition.

        The log has one row per commit and partition, so it stays small enough to hold on the driver.
        """
        folders = {d.rstrip("/").rsplit("/", 1)[-1]: d for d in _committed_dirs(self.spark, self.root)}
        new = [d for name, d in folders.items() if name not in self._records]
        if new:
            path = F.input_file_name().alias("_file")
            for r in self.spark.read.schema(LOG_SCHEMA).json(new).select(*LOG_SCHEMA.names, path).collect():
                self._records.setdefault(r["_file"].rsplit("/", 2)[-2], []).append(tuple(r)[:-1])
            for name in folders:
                self._records.setdefault(name, [])
        return [rec for name in folders for rec in self._records[name]]

    def merged_batches(self, log: list[tuple] | None = None) -> set[str]:
        """Ids of the batches already merged."""
        return {r[1] for r in (self.log() if log is None else log)}

    def _current_parts(self, log: list[tuple], parts: list[str] | None = None) -> dict[str, str]:
        latest: dict[str, tuple[int, str]] = {}
        for seq, _, part, data_dir in log:
            if part is None or (parts is not None and part not in parts):
                continue
            if part not in latest or seq > latest[part][0]:
                latest[part] = (seq, data_dir)
        return {part: d for part, (_, d) in latest.items()}

    def _read_parts(self, parts: dict[str, str]) -> DataFrame | None:
        by_dir: dict[str, list[str]] = {}
        for part, d in parts.items():
            by_dir.setdefault(d, []).append(part)
        # Filters on the partition column read only its folders, however Spark spells their names.
        frames = [
            self.spark.read.schema(self.schema).parquet(d).where(F.col(self.partition).isin(values)).select(*self.schema.names)
            for d, values in by_dir.items()
        ]
        if not frames:
            return None
        out = frames[0]
        for f in frames[1:]:
            out = out.unionByName(f)
        return out

    def read(self, parts: list[str] | None = None) -> DataFrame:
        """The current table, or only the given partitions of it."""
        current = self._read_parts(self._current_parts(self.log(), parts))
        return current if current is not None else self.spark.createDataFrame([], self.schema)

    def _winners(self, rows: DataFrame) -> DataFrame:
        payload = [c for c in self.schema.names if c not in self.key and c not in self.order]
        best = F.max(F.struct(*self.order, *payload)).alias("w")
        return rows.groupBy(*self.key).agg(best).select(*self.key, "w.*").select(*self.schema.names)

    def _spread(self, rows: DataFrame, n_parts: int) -> DataFrame:
        """Spread the rows of each touched partition over several write tasks.

        Rows are hashed on (partition, key slice), where the key slice splits each
        partition into ``ceil(shuffle partitions / n_parts)`` pieces, so a
        partition holding most of the table (one large run, one busy month) is
        written by many tasks. No partition count is fixed, so adaptive execution
        still merges small outputs and a small batch does not scatter into many
        tiny files.
        """
        try:
            tasks = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        except ValueError:
            tasks = self.spark.sparkContext.defaultParallelism
        pieces = max(1, -(-tasks // max(n_parts, 1)))
        piece = F.pmod(F.xxhash64(*[F.col(k) for k in self.key]), F.lit(pieces))
        return rows.repartition(F.col(self.partition), piece)

    def merge(self, batch_id: str, rows: DataFrame) -> bool:
        """Merge ``rows`` as batch ``batch_id``; returns False when the batch was merged before."""
        if batch_id in self.merged_batches():
            return False
        rows = self._winners(rows.select(*self.schema.names)).persist()
        try:
            touched = [r[0] for r in rows.select(self.partition).distinct().collect()]
            while batch_id not in self.merged_batches(log := self.log()):
                if self._commit(batch_id, rows, touched, log):
                    return True
            return False
        finally:
            rows.unpersist()

    def _commit(self, batch_id: str, rows: DataFrame, touched: list[str], log: list[tuple]) -> bool:
        """Write the touched partitions as ``log`` knows them with ``rows``; False if another writer committed since."""
        write_id = uuid.uuid4().hex
        data_dir = f"{self.root}/data/{write_id}"
        if touched:
            current = self._read_parts(self._current_parts(log, touched))
            combined = rows if current is None else current.unionByName(rows)
            self._spread(self._winners(combined), len(touched)).write.partitionBy(self.partition).parquet(data_dir)
        seq = max((r[0] for r in log), default=-1) + 1
        record = [(seq, batch_id, part, data_dir) for part in touched] or [(seq, batch_id, None, None)]
        pending, name = f"{self.root}/_pending/{write_id}", f"{seq:010d}"
        self.spark.createDataFrame(record, LOG_SCHEMA).coalesce(1).write.json(pending)
        fs, log_dir = _fs(self.spark, f"{self.root}/_log")
        fs.mkdirs(log_dir)
        if not _take_name(self.spark, pending, f"{self.root}/_log/{name}"):
            return False
        self._records[name] = record
        return True
