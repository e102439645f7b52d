"""Licences found by the digest of a canonical text.

Licence texts are copied with other line breaks, quotes, years and spellings.  A canonical form removes these
differences, after which a whole text either is a known licence or isn't, and a hash join with the digests of
known texts decides.  Whole documents, their single lines and any two lines in a row are looked up, so short notices
count too.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.known_licenses import known_texts
from tidewater.llm.shared import read_documents

# Lines that name a copyright holder: the word or sign, followed by a sign, a year or a placeholder.
COPYRIGHT_LINE = r"(?m)^[^\p{L}\p{N}\n(©]*(copyright[ \t]*(\(c\)|©|\d|<|\[)|(\(c\)|©)[ \t]*\d|all rights reserved\.?[ \t]*$).*$"
# Spellings that count as equal, applied to lower-case words without punctuation.
SPELLINGS = {
    "licence": "license",
    "sub license": "sublicense",
    "non infringement": "noninfringement",
    "merchantibility": "merchantability",
    "acknowledgement": "acknowledgment",
    "favour": "favor",
    "organisation": "organization",
    "per cent": "percent",
    "copyright owner": "copyright holder",
}


def usual_spelling(words: Column) -> Column:
    """Lower-case words without punctuation in their usual spelling."""
    for spelling, usual in SPELLINGS.items():
        words = F.replace(words, F.lit(spelling), F.lit(usual))
    return words


def canonical_lines(text: Column) -> Column:
    """The non-empty lines of a text in canonical form."""
    plain = F.regexp_replace(F.lower(text), COPYRIGHT_LINE, "")
    plain = F.regexp_replace(plain, r"[^\p{L}\p{N}\n]+", " ")
    lines = F.split(usual_spelling(plain), "\n")
    return F.filter(F.transform(lines, lambda line: F.trim(line)), lambda line: line != "")


def canonical_text(lines: Column) -> Column:
    """A whole text from its canonical lines; a spelling of two words can be split between lines, so it is looked for again."""
    return usual_spelling(F.array_join(lines, " "))


def known_digests(spark: SparkSession, texts: Iterable[tuple[str, str]]) -> DataFrame:
    """digest, length and license of each known text given as (license, text)."""
    known = spark.createDataFrame(list(texts), "license string, text string")
    whole = canonical_text(canonical_lines(F.col("text")))
    return known.select(F.sha2(whole, 256).alias("digest"), F.length(whole).alias("length"), "license").distinct()


def scan(documents: DataFrame, known: DataFrame) -> DataFrame:
    """Per document: doc_id, canonical_sha256, license (of the whole text, else null) and notices.

    ``notices`` lists the licences that single lines, or two in a row, name.  ``known`` comes from ``known_digests``; it holds
    hand-picked texts, so it is broadcast.  Null and empty texts have no licence.  Rows that repeat a doc_id with
    the same canonical text are one row.
    """
    lengths = [row.length for row in known.select("length").distinct().collect()]

    def digests(lines: Column) -> Column:
        whole = canonical_text(lines)
        pairs = F.zip_with(lines, F.slice(lines, F.lit(2), F.size(lines)), lambda a, b: F.concat_ws(" ", a, b))
        # Only texts as long as a known one can match.
        likely = F.array_distinct(F.filter(F.concat(lines, pairs), lambda x: F.length(x).isin(lengths)))
        return F.struct(F.sha2(whole, 256).alias("whole"), F.transform(likely, lambda x: F.sha2(x, 256)).alias("lines"))

    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    found = documents.select(F.col("doc_id").cast("long"), F.get(F.transform(F.array(canonical_lines(text)), digests), F.lit(0)).alias("d"))
    looked_up = found.select("doc_id", F.col("d.whole").alias("canonical_sha256"), F.explode(F.array_union(F.array("d.whole"), "d.lines")).alias("digest"))
    matched = looked_up.join(F.broadcast(known.select("digest", "license")), "digest", "left")
    whole = F.col("digest") == F.col("canonical_sha256")
    return matched.groupBy("doc_id", "canonical_sha256").agg(
        F.min(F.when(whole, F.col("license"))).alias("license"), F.sort_array(F.collect_set("license")).alias("notices")
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences of all documents of a data folder."""
    return scan(read_documents(spark, data_dir), known_digests(spark, known_texts()))
