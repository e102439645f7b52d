"""Tables kept in a folder of Parquet files.

``KeyedTable`` is an upsert table for keyed results such as the hourly spend
report, and ``SummedTable`` one whose values add up.  Each micro-batch writes its
changed rows into its own folder
``batch=<position>-<writer>-<number>``.  Positions count up over all writers,
and reading takes, per key, the row with the highest one unless told otherwise.  Writer and number
identify a batch: the writer is the streaming query, whose id survives restarts
but not a new checkpoint.  So a replayed batch is skipped, while a new stream or
a snapshot never takes another batch's place.  A folder without ``_SUCCESS`` is
unfinished; readers pass over it and its batch is written again.  One writer at
a time may write a table.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.session import materialize


def _batches(spark: SparkSession, path: str) -> dict[str, bool]:
    """Names of a table's batch folders in order of position, and whether each is finished."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    fs = hadoop.Path(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = fs.globStatus(hadoop.Path(f"{path}/batch=*")) or []
    names = sorted(status.getPath().getName().removeprefix("batch=") for status in found)
    return {name: fs.exists(hadoop.Path(f"{path}/batch={name}/_SUCCESS")) for name in names}


def _write_batch(rows: DataFrame, path: str, number: int, writer: str | None = None) -> None:
    """Write one batch behind all others, unless its writer has already finished it."""
    spark = rows.sparkSession
    writer = writer or spark.sparkContext.getLocalProperty("sql.streaming.queryId") or "batch"
    batches = _batches(spark, path)
    same = f"-{writer}-{int(number)}"
    if any(name.endswith(same) and finished for name, finished in batches.items()):
        return
    position = 1 + max((int(name.split("-")[0]) for name in batches), default=0)
    rows.write.parquet(f"{path}/batch={position:012d}{same}")


class KeyedTable:
    """An upsert table; of a key's rows the largest by the columns ``newest`` is current, by default the latest batch's.

    With event times as ``newest``, an old event that arrives late changes nothing.
    """

    def __init__(self, path: str, keys: Sequence[str], newest: Sequence[str] = ("batch",)):
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.newest = list(newest)

    def upsert(self, rows: DataFrame, batch_id: int) -> None:
        """Write the changed rows of one batch; a replayed, finished batch is skipped."""
        _write_batch(rows, self.path, batch_id)

    def exists(self, spark: SparkSession) -> bool:
        jvm = spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(self.path)
        fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        return fs.exists(hpath)

    def _stored(self, spark: SparkSession) -> DataFrame:
        """The rows of all finished batches."""
        finished = [f"{self.path}/batch={name}" for name, done in _batches(spark, self.path).items() if done]
        return spark.read.option("basePath", self.path).parquet(*finished)

    def read(self, spark: SparkSession) -> DataFrame:
        """Current rows, one per key."""
        raw = self._stored(spark)
        values = [c for c in raw.columns if c not in self.keys and c != "batch"]
        rank = [F.col(c).alias(f"_n{i}") for i, c in enumerate(self.newest)]
        latest = F.max(F.struct(*rank, *[F.col(c).alias(c) for c in values]))
        return raw.groupBy(*self.keys).agg(latest.alias("_r")).select(*self.keys, *[F.col(f"_r.{c}").alias(c) for c in values])

    def compact(self, spark: SparkSession) -> None:
        """Write the current rows as one snapshot; the owner can then drop the older folders."""
        _write_batch(materialize(self.read(spark)), self.path, 0, f"snapshot-{uuid.uuid4().hex}")


class SummedTable(KeyedTable):
    """A keyed table whose values grow: a batch holds what it adds to each key, and reading adds up.

    A stream needs no state for its sums then, and as replayed batches are skipped, nothing counts twice.
    """

    def _stored(self, spark: SparkSession) -> DataFrame:
        """The rows since the last snapshot, which holds all before it."""
        names = [name for name, done in _batches(spark, self.path).items() if done]
        snapshots = [i for i, name in enumerate(names) if "-snapshot-" in name]
        since = names[snapshots[-1] :] if snapshots else names
        return spark.read.option("basePath", self.path).parquet(*[f"{self.path}/batch={name}" for name in since])

    def read(self, spark: SparkSession) -> DataFrame:
        """Current sums, one row per key."""
        raw = self._stored(spark)
        values = [c for c in raw.columns if c not in self.keys and c != "batch"]
        return raw.groupBy(*self.keys).agg(*[F.sum(c).alias(c) for c in values])


def append_batch(rows: DataFrame, path: str, batch_id: int) -> None:
    """Append-only table: one folder per batch, so a replayed batch adds nothing twice."""
    _write_batch(rows, path.rstrip("/"), batch_id)


def write_table(rows: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a whole result as a table.

    The output depends only on the input, so rerunning over the same input
    with ``mode="overwrite"`` (the caller's choice) gives the same table.
    """
    rows.write.mode(mode).parquet(path)
