"""Removal of lines that several documents share, keeping each in the first document that has it.

Lines are reduced to 128-bit hashes.  The hashes are cut into ranges by (hash, document) and sorted inside by
document and position, so one pass over a range sees the first occurrence of every line first.  A very common line
spreads over many ranges; each range reports the hash it ends with, one row per range, which settles the lines at
the start of the next ones.  The result is a compressed bitmap of kept lines for each document that loses any,
not its text.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.shared import ASCII_LOWER, read_documents, stage, use_small_batches, utf8_texts

MIN_CHARS = 10
LINE_SCHEMA = "h1 long, h2 long, doc_id long, text_id long, line int"
# A null doc_id takes part as the smallest id there is.
NULL_ID = -(1 << 63)


def _keyed(documents: DataFrame) -> DataFrame:
    """The documents' id, text and text_id, which tells apart rows that repeat an id with another text."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return documents.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(NULL_ID)).alias("doc_id"), F.xxhash64(text).alias("text_id"), text.alias("text")
    )


def line_hashes(documents: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """One row per line whose key, stripped and in lower case, has at least ``min_chars`` code points."""
    import pyarrow as pa
    from xxhash import xxh3_128_digest

    use_small_batches(documents.sparkSession)

    def hash_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, lines, digests = [], [], []
            for row, text in enumerate(utf8_texts(batch.column(2))):
                for i, line in enumerate(text.split(b"\n")):
                    key = line.strip()
                    if len(key) >= min_chars and (key.isascii() or len(key.decode("utf-8", "replace")) >= min_chars):
                        rows.append(row)
                        lines.append(i)
                        digests.append(xxh3_128_digest(key.translate(ASCII_LOWER)))
            halves = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2)
            at = pa.array(rows, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(halves[:, 0]), pa.array(halves[:, 1]), batch.column(0).take(at), batch.column(1).take(at), pa.array(lines, pa.int32())],
                names=["h1", "h2", "doc_id", "text_id", "line"],
            )

    return _keyed(documents).mapInArrow(hash_lines, LINE_SCHEMA)


def _later_occurrences(lines: DataFrame) -> DataFrame:
    """Stream each sorted range of hashes and report the lines that an earlier document has.

    Besides these (``sure``), a range reports the kept lines of its first hash, which an earlier range may hold,
    and a row with line -1 for the hash it ends with.
    """
    import pyarrow as pa

    def stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part, start, last = TaskContext.get().partitionId(), None, None  # last: hash and its first document
        names = ["part", "sure", "h1", "h2", "doc_id", "text_id", "line"]
        for batch in batches:
            if not batch.num_rows:
                continue
            h1, h2, doc = (batch.column(i).to_numpy() for i in range(3))
            start = start or (h1[0], h2[0])
            new = np.concatenate([[True], (h1[1:] != h1[:-1]) | (h2[1:] != h2[:-1])])
            run = np.maximum.accumulate(np.where(new, np.arange(len(doc)), 0))
            first = doc[run]
            if last and last[:2] == (h1[0], h2[0]):
                first[run == 0] = last[2]
            last = (h1[-1], h2[-1], first[-1])
            sure = doc != first
            at = np.flatnonzero(sure | ((h1 == start[0]) & (h2 == start[1])))
            picked = [column.take(pa.array(at)) for column in batch.columns]
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(at), part, np.int32)), pa.array(sure[at]), *picked], names=names)
        if last:
            end = [[part], [True], [int(last[0])], [int(last[1])], [0], [0], [-1]]
            types = [pa.int32(), pa.bool_(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.int32()]
            yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(end, types, strict=True)], names=names)

    order = ["h1", "h2", "doc_id"]
    ranges = lines.repartitionByRange(*order).sortWithinPartitions(*order, "text_id", "line")
    return ranges.mapInArrow(stream, f"part int, sure boolean, {LINE_SCHEMA}")


def keep_bitmaps(documents: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """doc_id, text_id and keep for every document that loses lines.

    ``keep`` is a zlib-compressed bitmap, first line first, 1 for a kept line; lines behind its end are kept too.
    A line found in several documents stays, with its repeats, only in the smallest doc_id.
    """
    import pyarrow as pa

    found = stage(_later_occurrences(stage(line_hashes(documents, min_chars), "line-hashes")), "shared-lines")
    ends = found.where("line = -1").select(F.col("part").alias("before"), F.col("h1").alias("e1"), F.col("h2").alias("e2"))
    open_lines = found.where("not sure and line >= 0")
    continued = open_lines.join(
        F.broadcast(ends), (F.col("h1") == F.col("e1")) & (F.col("h2") == F.col("e2")) & (F.col("before") < F.col("part")), "left_semi"
    )
    dropped = found.where("sure and line >= 0").unionByName(continued)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            maps = []
            for lines in batch.column(2):
                lines = lines.values.to_numpy()
                keep = np.ones(lines.max() + 1, bool)
                keep[lines] = False
                maps.append(zlib.compress(np.packbits(np.append(keep, np.ones(-len(keep) % 8, bool))).tobytes()))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(maps, pa.binary())], names=["doc_id", "text_id", "keep"])

    lists = dropped.groupBy("doc_id", "text_id").agg(F.collect_list("line").alias("lines"))
    return lists.mapInArrow(pack, "doc_id long, text_id long, keep binary")


def cut_lines(documents: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Apply keep bitmaps: doc_id, n_lines (before), n_dropped and the text of the kept lines.

    A null or empty text is one empty line.
    """
    import pyarrow as pa

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, dropped, texts = [], [], []
            for text, keep in zip(utf8_texts(batch.column(1)), batch.column(2).to_pylist(), strict=True):
                lines = text.split(b"\n")
                counts.append(len(lines))
                if keep:
                    bits = np.unpackbits(np.frombuffer(zlib.decompress(keep), np.uint8))[: len(lines)]
                    lines = [x for i, x in enumerate(lines) if i >= len(bits) or bits[i]]
                    text = b"\n".join(lines)
                dropped.append(counts[-1] - len(lines))
                texts.append(text)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(dropped, pa.int64()), pa.array(texts, pa.binary()).cast(pa.string())],
                names=["doc_id", "n_lines", "n_dropped", "text"],
            )

    use_small_batches(documents.sparkSession)
    joined = _keyed(documents).join(bitmaps, ["doc_id", "text_id"], "left").select("doc_id", "text", "keep")
    return joined.mapInArrow(cut, "doc_id long, n_lines long, n_dropped long, text string").withColumn(
        "doc_id", F.when(F.col("doc_id") != NULL_ID, F.col("doc_id"))
    )


def shared_lines_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document of a data folder without lines of earlier documents."""
    documents = read_documents(spark, data_dir)
    cut = cut_lines(documents, stage(keep_bitmaps(documents), "keep-bitmaps"))
    return cut.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
