"""Quality rules as a ledger of measurements and failure bits.

Every text is measured once.  Each rule then sets one bit of ``failed``, and a policy is a named set of rules: to
apply another policy, or to see what a rule is worth, only the ledger is read, never the texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.shared import read_documents

# Rule names in bit order, with the condition on the measurements under which a text fails.  Append only.
RULES: dict[str, Callable[[Column], Column]] = {
    "few_words": lambda m: m.n_words < 20,
    "repeated_words": lambda m: 100 * m.n_repeat_words > 30 * m.n_words,
    "many_symbols": lambda m: 10 * m.n_symbols > m.n_words,
    "repeated_lines": lambda m: 2 * m.n_dup_lines > m.n_lines,
    "word_length": lambda m: (m.word_chars < 3 * m.n_words) | (m.word_chars > 10 * m.n_words),
    "stuttering": lambda m: 5 * m.n_stutters > m.n_words,
}
BASE = ("few_words", "repeated_words")
POLICIES: dict[str, tuple[str, ...]] = {"base": BASE, "v1": tuple(RULES)}

REPEAT_WINDOW = 8


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _repeated_words(words: Column, window: int) -> Column:
    """Number of words that lie in a window of words found twice or more."""

    def covered(starts: Column) -> Column:
        zero = F.struct(F.lit(0).alias("n"), F.lit(-window).alias("at"))
        step = lambda acc, at: F.struct((acc.n + F.least(F.lit(window), at - acc.at)).alias("n"), at.alias("at"))
        return F.aggregate(starts, zero, step, lambda acc: acc.n)

    def starts(windows: Column) -> Column:
        placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        same = lambda a, b: F.coalesce(a.h == b.h, F.lit(False))
        repeated = lambda all_: F.transform(
            all_, lambda w, k: F.when(same(w, F.get(all_, k - 1)) | same(w, F.get(all_, k + 1)), w.i)
        )
        return F.sort_array(F.filter(_let(placed, repeated), lambda i: i.isNotNull()))

    def count(hashes: Column) -> Column:
        windows = F.transform(F.sequence(F.lit(1), F.size(hashes) - window + 1), lambda i: F.xxhash64(F.slice(hashes, i, window)))
        # Most texts repeat no window, which the distinct count shows without sorting.
        return _let(windows, lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), 0).otherwise(covered(starts(w))))

    return F.when(F.size(words) < window, 0).otherwise(_let(F.transform(words, lambda w: F.xxhash64(w)), count))


MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_stutters")


def ledger_entry(text: Column) -> Column:
    """Struct of the ``MEASURES`` of one whole text and ``failed``, one bit per failed rule; null has no words.

    Words are runs of characters other than the six ASCII white-space characters; lines end at line feeds.  A
    stutter is a word equal to the one before it.
    """
    text = F.coalesce(text.cast("string"), F.lit(""))
    words = F.filter(F.split(text, r"[ \t-\r]+"), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^ \t-\r]"))

    def entry(parts: Column) -> Column:
        w, x = parts.words, parts.lines
        measures = {
            "n_words": F.size(w),
            "word_chars": F.length(F.array_join(w, "")),
            "n_symbols": F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")),
            "n_dup_lines": F.size(x) - F.size(F.array_distinct(x)),
            "n_repeat_words": _repeated_words(w, REPEAT_WINDOW),
            "n_lines": F.size(x),
            "n_stutters": F.size(F.filter(w, lambda word, i: word == F.get(w, i - 1))),
        }
        return _let(F.struct(*[measures[name].cast("long").alias(name) for name in MEASURES]), judged)

    def judged(m: Column) -> Column:
        failed = F.lit(0).cast("long")
        for bit, rule in enumerate(RULES.values()):
            failed = failed.bitwiseOR(F.when(rule(m), F.lit(1 << bit)).otherwise(F.lit(0)).cast("long"))
        return F.struct(*[m[name].alias(name) for name in MEASURES], failed.alias("failed"))

    return _let(F.struct(words.alias("words"), lines.alias("lines")), entry)


def ledger(documents: DataFrame) -> DataFrame:
    """doc_id, measurements and ``failed`` of every document; repeated rows have an entry each."""
    entries = documents.select(F.col("doc_id").cast("long"), ledger_entry(F.col("text")).alias("entry"))
    return entries.select("doc_id", "entry.*")


def mask(rules: Iterable[str]) -> int:
    """Bits of the named rules."""
    names = list(RULES)
    return sum(1 << names.index(rule) for rule in set(rules))


def passes(policy: str, failed: Column | None = None) -> Column:
    """Whether a ledger row passes a policy."""
    failed = F.col("failed") if failed is None else failed
    return failed.bitwiseAND(F.lit(mask(POLICIES[policy])).cast("long")) == 0


def passing_documents(documents: DataFrame, policy: str = "v1") -> DataFrame:
    """The documents, with all their columns, that pass a policy."""
    return documents.where(passes(policy, ledger_entry(documents["text"])["failed"]))


def ablation(entries: DataFrame, policy: str = "v1") -> DataFrame:
    """For each rule of a policy: how many documents fail it, and how many fail nothing else.

    The second number is what the policy would keep in addition without the rule.
    """
    patterns = entries.groupBy(F.col("failed").bitwiseAND(F.lit(mask(POLICIES[policy])).cast("long")).alias("failed")).count()
    rules = F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(mask([r])).cast("long").alias("bit")) for r in POLICIES[policy]]))
    hit = F.col("failed").bitwiseAND(F.col("r.bit")) != 0
    return patterns.select("failed", "count", rules.alias("r")).groupBy("r.rule").agg(
        F.coalesce(F.sum(F.when(hit, F.col("count"))), F.lit(0)).alias("n_failed"),
        F.coalesce(F.sum(F.when(F.col("failed") == F.col("r.bit"), F.col("count"))), F.lit(0)).alias("n_failed_alone"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measurements and verdict for every document of a data folder."""
    return ledger(read_documents(spark, data_dir)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~passes("base")).alias("base_failed"), passes("v1").alias("kept"), "failed",
    )
