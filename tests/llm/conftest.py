"""Small document tables for the corpus operators."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def rows(*texts, start: int = 0, source: str | None = "a"):
    return [(start + i, t, "en", source, len(t or "")) for i, t in enumerate(texts)]


def prose(seed: int, words: int) -> str:
    """Made-up words in random order, with a line feed now and then."""
    rng = random.Random(seed)
    syllable = lambda: rng.choice("bdklmnr") + rng.choice("aeiou") + rng.choice(["", "n", "st"])
    return "".join(syllable() + syllable() + rng.choice("    \n") for _ in range(words))


# Texts that are easily mishandled: null, empty, white space, other scripts, markers, one very long word.
ODD_TEXTS = [
    None, "", " \t\r\n\x0b\x0c ", "One", "one two", "A b C d A b C d", "\n\n", "Straße ÉCOLE ß é\u0301 \u00a0x", "😀 ▁ a▁b  c   ",
    "<|endoftext|> it's we'll", "x\x1cy\x85z", "a" * 5000, "same line of text\nSAME LINE OF TEXT  \nother", "  Same Line of text\t\nlast",
]


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Odd texts with copies, a null id, a repeated row, a null source and columns whose names clash with results."""
    table = rows(*ODD_TEXTS) + rows(*ODD_TEXTS, start=100, source=None) + rows(*[prose(i, 120) for i in range(8)], start=200, source="b")
    table += [table[5], (None, "no id at all", None, None, None), (None, None, None, "c", None)]
    df = spark.createDataFrame(table, SCHEMA)
    clashing = ["print", "kept", "size", "failed", "digest", "block", "own", "shard", "keep", "words", "name"]
    return df.selectExpr("*", *[f"'x' AS {name}" for name in clashing])


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def folder(tmp_path_factory):
    return lambda: str(tmp_path_factory.mktemp("llm") / "files")
