import hashlib
import re
from collections import Counter

import numpy as np
from hypothesis import given
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from shoplens.llm.token_alignment import ByteTokens, align_tokens, common_ends, rate_links, tokenizer_file
from tests.llm.rows import documents, odd_texts, prose

FILES = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")
# Made-up texts with special tokens' names, odd white space and characters of several scripts.
TEXTS = [
    *odd_texts(), "<s> a </s><|endoftext|>", "x▁y z", "中文 文中 café ñandú", "a  b \n c\t d ", " lead", "é ﬁ 　 x", "\x00 nul", "😀😀 ok 😀",
    "1234567 89", "don't can't", "the the the cat", prose(7, 300), "=" * 300, "  b",
]


TABLE = ByteTokens(FILES[0]).bytes_of


def tokens(text, encoder, model):
    """Token ids with their ends, from the whole text at once; None if bytes are lost."""
    whole = (" " + text).encode()
    if encoder == "a":
        ids = model.encode(" " + text, add_special_tokens=False).ids
        parts = [TABLE[i] for i in ids]
    else:
        ids = model.encode(text)
        pieces = [model.id_to_piece(i) for i in ids]
        parts = [bytes([int(p[3:5], 16)]) if re.fullmatch("<0x..>", p) else p.replace("▁", " ").encode() for p in pieces]
    ends, at = [], 0
    for part in parts:
        at += len(part)
        ends.append(at)
    return (ids, ends) if b"".join(parts) == whole else None


def aligned(text, a, b):
    if not text:
        return []
    left, right = tokens(text, "a", a), tokens(text, "b", b)
    if left is None or right is None:
        return []
    both = set(left[1]) & set(right[1])
    cut = [[0, *(n for n, end in enumerate(ends, 1) if end in both)] for _, ends in (left, right)]
    return [(left[0][i:k], right[0][j:m]) for i, k, j, m in zip(cut[0], cut[0][1:], cut[1], cut[1][1:])]


def test_alignment_and_links_match_brute_force(spark):
    a = Tokenizer.from_file(FILES[0])
    a.encode_special_tokens = True
    b = SentencePieceProcessor(model_file=FILES[1])
    groups = [aligned(t, a, b) for t in TEXTS]
    assert sum(map(bool, groups)) > 25
    links = [Counter((x, y) for g in own for x in g[0] for y in g[1]) for own in groups]
    count = Counter(pair for own in links for pair in own)
    top = {}
    for (x, _), n in count.items():
        top[x] = max(top.get(x, 0), n)
    docs = documents(spark, TEXTS).withColumnRenamed("lang", "groups").withColumnRenamed("source", "n_links").repartition(3)
    lines = {r["doc_id"]: r for r in align_tokens(docs, *FILES).collect()}
    rated = rate_links(docs, *FILES)
    assert rated.columns == ["doc_id", "groups", "row", "id", "n_a", "n_b", "n_groups", "groups_sha256", "n_links", "n_best", "count_sum"]
    rows = {r["doc_id"]: r for r in rated.collect()}
    assert len(rows) == len(lines) == len(TEXTS)
    for i, own in enumerate(groups):
        assert lines[i]["groups"] == ";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in own)
        assert (lines[i]["n_a"], lines[i]["n_b"], lines[i]["n_groups"]) == (sum(len(x) for x, _ in own), sum(len(y) for _, y in own), len(own))
        assert (rows[i]["n_a"], rows[i]["n_b"], rows[i]["n_groups"]) == (lines[i]["n_a"], lines[i]["n_b"], len(own))
        assert rows[i]["groups_sha256"] == (hashlib.sha256(lines[i]["groups"].encode()).hexdigest() if own else "")
        assert rows[i]["n_links"] == sum(links[i].values())
        assert rows[i]["count_sum"] == sum(n * count[p] for p, n in links[i].items())
        assert rows[i]["n_best"] == sum(n for p, n in links[i].items() if count[p] == top[p[0]])


def test_alignment_of_nothing(spark):
    for job in (align_tokens, rate_links):
        assert job(documents(spark).limit(0), *FILES).isEmpty()
        assert job(documents(spark, [None, ""]), *FILES).count() == 2


@given(st.sets(st.integers(0, 300)), st.sets(st.integers(0, 300)))
def test_common_ends_are_all_found(a, b):
    a, b = sorted(a), sorted(b)
    found = common_ends(np.array(a, dtype=np.int64), np.array(b, dtype=np.int64))
    assert found.tolist() == [[a.index(x), b.index(x)] for x in sorted({*a} & {*b})]
