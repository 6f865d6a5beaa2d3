"""Upsert sinks: keep the latest row per key from a stream of revisions.

Update-mode aggregations emit, per micro-batch, the new value of every key
that changed.  ``UpsertLog`` appends each batch's revisions to a Parquet
folder partitioned by batch id; writing a batch replaces that batch's
folder, even by no rows, so a batch re-run after a failure leaves exactly one copy.  The
table is the latest revision per key (``latest``), one grouped ``max_by``.

``compact`` writes the table as of a batch into a new snapshot folder; later
reads start from the newest snapshot and open only the folders of the batches
after it, so reads stay cheap on long-running jobs; ``compact_every`` does so
regularly.  Snapshots are new folders; nothing is deleted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import to_local_path

BATCH_COL = "_batch_id"
THROUGH_COL = "_through"


def _filesystem(path: str):
    from pyarrow import fs

    if path.startswith("file:") or "://" not in path:
        return fs.LocalFileSystem(), to_local_path(path)
    return fs.FileSystem.from_uri(path)


def _partition_values(path: str, column: str) -> list[int]:
    """Values of a ``column=value`` partition folder level below ``path``."""
    from pyarrow import fs

    filesystem, base = _filesystem(path)
    info = filesystem.get_file_info(base)
    if info.type != fs.FileType.Directory:
        return []
    values = []
    for entry in filesystem.get_file_info(fs.FileSelector(base)):
        name = entry.base_name
        if entry.type == fs.FileType.Directory and name.startswith(f"{column}="):
            values.append(int(name.split("=", 1)[1]))
    return sorted(values)


def write_batch(batch: DataFrame, path: str, batch_id: int) -> None:
    """Write a micro-batch to its own folder below ``path``; repeating it replaces what it wrote before."""
    batch.write.mode("overwrite").parquet(f"{path.rstrip('/')}/{BATCH_COL}={int(batch_id)}")


class UpsertLog:
    """A revision log at ``path`` whose table is the latest row per ``keys``.

    With ``compact_every``, each so many batches written are compacted.
    """

    def __init__(self, path: str, keys: Sequence[str], compact_every: int | None = None):
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.compact_every = compact_every

    @property
    def log_path(self) -> str:
        return f"{self.path}/log"

    @property
    def snapshot_path(self) -> str:
        return f"{self.path}/snapshots"

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        """``foreachBatch`` handler: store the batch's revisions under its id."""
        write_batch(batch, self.log_path, batch_id)
        if self.compact_every and batch_id % self.compact_every == self.compact_every - 1:
            self.compact(batch.sparkSession)

    def has_batches_before(self, batch_id: int) -> bool:
        """Whether any batch before ``batch_id`` was written."""
        return any(b < batch_id for b in _partition_values(self.log_path, BATCH_COL))

    def _snapshots(self) -> list[int]:
        """Batches up to which a finished snapshot exists; interrupted ones don't count."""
        from pyarrow import fs

        found = _partition_values(self.snapshot_path, THROUGH_COL)
        filesystem, base = _filesystem(self.snapshot_path)
        marks = [f"{base}/{THROUGH_COL}={through}/_SUCCESS" for through in found]
        return [n for n, mark in zip(found, marks, strict=True) if filesystem.get_file_info(mark).type == fs.FileType.File]

    def _revisions(self, spark: SparkSession, through: int | None = None) -> DataFrame:
        def until(batches: list[int]) -> list[int]:
            return [b for b in batches if through is None or b <= through]

        newest = max(until(self._snapshots()), default=None)
        later = [b for b in until(_partition_values(self.log_path, BATCH_COL)) if newest is None or b > newest]
        log = None
        if later or newest is None:
            folders = [f"{self.log_path}/{BATCH_COL}={b}" for b in later] or [self.log_path]
            log = spark.read.option("basePath", self.log_path).parquet(*folders)
            log = log.withColumn(BATCH_COL, F.col(BATCH_COL).cast("bigint"))
        if newest is None:
            return log
        base = spark.read.parquet(f"{self.snapshot_path}/{THROUGH_COL}={newest}")
        base = base.withColumn(BATCH_COL, F.lit(newest).cast("bigint"))
        return base if log is None else base.unionByName(log)

    def latest(self, spark: SparkSession, through: int | None = None, only: DataFrame | None = None) -> DataFrame:
        """The table: for every key, its row from the latest batch that revised it.

        ``only`` restricts it to the keys of a small table.  Files whose range of
        the first key lies outside theirs are then not read, so with windows as
        keys the cost does not grow with the table's past.
        """
        revisions = self._revisions(spark, through)
        if only is not None:
            low, high = only.agg(F.min(self.keys[0]), F.max(self.keys[0])).first()
            revisions = revisions.where(F.col(self.keys[0]).between(low, high)).join(only, self.keys, "left_semi")
        values = [c for c in revisions.columns if c not in self.keys and c != BATCH_COL]
        newest = F.max_by(F.struct(*[F.col(c) for c in values]), F.col(BATCH_COL)).alias("_row")
        return revisions.groupBy(*self.keys).agg(newest).select(
            *self.keys, *[F.col(f"_row.{c}").alias(c) for c in values]
        )

    def compact(self, spark: SparkSession) -> int | None:
        """Write the table as of the newest batch as a snapshot; return that batch id."""
        batches = _partition_values(self.log_path, BATCH_COL)
        if not batches:
            return None
        through = batches[-1]
        if through in self._snapshots():
            return through
        table = self.latest(spark, through)
        # Overwrites what an interrupted attempt at the same snapshot left.
        table.write.mode("overwrite").parquet(f"{self.snapshot_path}/{THROUGH_COL}={through}")
        return through
