import random
import re
from collections import Counter

import pytest

from shoplens.llm import phrases
from shoplens.llm.phrases import find_phrases
from tests.llm.rows import documents, odd_texts


def expected(texts, langs, least, top):
    """Every phrase counted on its own, every cut tried."""
    counts, words = {}, Counter()
    for text, lang in zip(texts, langs):
        lower = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
        own = counts.setdefault(lang or "und", Counter())
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            found = re.findall(r"[^\x20\x09]+", piece)
            words[lang or "und"] += len(found)
            own.update(tuple(found[i:i + k]) for k in range(1, 6) for i in range(len(found) - k + 1))
    rows = []
    for lang, own in counts.items():
        candidates = {p: a for p, a in own.items() if len(p) > 1 and a >= least}
        within = {(q[i:i + k], a) for q, a in candidates.items() for k in range(2, len(q)) for i in range(len(q) - k + 1)}
        scored = []
        for p, a in candidates.items():
            if (p, a) not in within:
                score, _, left, right = min(
                    (1000 * a * words[lang] // (own[p[:k]] * own[p[k:]]), k, own[p[:k]], own[p[k:]]) for k in range(1, len(p))
                )
                scored.append((-score, -a, " ".join(p).encode(), left, right))
        rows += [
            (lang, i, p.decode(), -a, left, right, words[lang], -score)
            for i, (score, a, p, left, right) in enumerate(sorted(scored)[:top], 1)
        ]
    return sorted(rows)


def texts():
    r = random.Random(3)
    words = ["new", "york", "City", "ß", "the", "of", "a", "in", "o'clock", "x\x00y", "\xa0"]
    marks = [" ", " ", " ", " ", "  ", "\t", ". ", ",", "\n", "! "]
    prose = ["".join(r.choice(words) + r.choice(marks) for _ in range(r.randrange(120))) for _ in range(60)]
    return [*odd_texts()[:16], *prose, *["As a matter of fact, at the end of the day it is so"] * 7, "a a a a a a a a"]


@pytest.mark.parametrize("size", [phrases.FILTER_WORDS, 1])
def test_phrases_match_brute_force(spark, monkeypatch, size):
    # With a filter of one word, nearly everything passes and the counts must not change.
    monkeypatch.setattr(phrases, "FILTER_WORDS", size)
    rows = documents(spark, texts()).repartition(3)
    langs = [r["lang"] for r in sorted(rows.collect(), key=lambda r: r["doc_id"])]
    for least, top in ((7, 2000), (3, 20)):
        found = sorted(tuple(r) for r in find_phrases(rows, least=least, top=top).collect())
        assert found == expected(texts(), langs, least, top) and len(found) > 30


def test_phrases_of_nothing(spark):
    assert find_phrases(documents(spark).limit(0)).isEmpty()
    assert find_phrases(documents(spark, [None, "", " . "]), least=1).isEmpty()
