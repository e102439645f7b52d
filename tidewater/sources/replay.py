"""Stored feeds as streams: history runs through a streaming job just as live data does."""

from __future__ import annotations

import time
from collections.abc import Sequence

from pyspark.sql import DataFrame


def replay(feed: DataFrame, order: Sequence[str], path: str, steps: int = 4, rows_per_file: int = 1_000_000) -> DataFrame:
    """A stream of the feed's rows in the given order, one file of consecutive rows per trigger.

    The rows are written to the new folder ``path`` in at least ``steps`` files (fewer for very few rows) of about
    ``rows_per_file`` rows at most.  Streams take files by age, so each file is dated after the one before it.  A query
    on this stream that is started again with its checkpoint goes on with the next file.
    """
    spark = feed.sparkSession
    files = max(steps, -(-feed.count() // rows_per_file))
    feed.repartitionByRange(files, *order).sortWithinPartitions(*order).write.parquet(path)
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    folder = hadoop.Path(path)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    parts = sorted((f.getPath() for f in fs.listStatus(folder) if f.getPath().getName().startswith("part-")), key=lambda p: p.getName())
    first = int(time.time()) - len(parts)
    for i, part in enumerate(parts):
        fs.setTimes(part, (first + i) * 1000, -1)
    return spark.readStream.schema(feed.schema).option("maxFilesPerTrigger", "1").parquet(path)
