"""Small tables made up for the tests, with the odd rows that real ones have."""

from __future__ import annotations

import random

DOCS = "doc_id long, text string, lang string, source string, `row` string, id string"
WORDS = [a + b for a in "ka lo mi nu pe ra so ti".split() for b in "ba de fi go hu ju la ne".split()]


def prose(seed: int, words: int) -> str:
    r = random.Random(seed)
    return " ".join(r.choice(WORDS) + ("." if r.random() < 0.15 else "") for _ in range(words))


def odd_texts() -> list[str | None]:
    long = prose(1, 60)
    words = long.split()
    return [
        long, long, None, "", "   ", "\t\n", "one", "One", "one two three", "one  two\nthree", "§§ 42 !", "ß",
        " ".join([*words[:50], "other", *words[51:]]), " ".join(words[:30] + ["x"] * 30), long.upper(), "  " + long + " ",
        prose(2, 20_000), prose(3, 12), "a " * 50, "a " * 500,
    ]


def documents(spark, texts=None):
    """``texts`` as documents, with columns named like the operators' own."""
    texts = odd_texts() if texts is None else texts
    rows = [(i, t, [None, "en", "de"][i % 3], [None, "", "b", "a"][i % 4], "r", "i") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)
