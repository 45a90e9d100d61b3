import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoplens.llm import recurrent
from shoplens.llm.recurrent import STATE, Learner, Network, log_likelihoods, score_texts
from tests.llm.rows import documents, odd_texts
from tests.support import data_dir


def test_counts_and_base_scores_match_brute_force(spark):
    texts = odd_texts()
    tokens = [[*re.findall(r"[^ \t-\r]+", re.sub("[A-Z]+", lambda m: m[0].lower(), t or "")), ""] for t in texts]
    count = Counter(w for i, own in enumerate(tokens) if i % 7 != 2 for w in own)
    total = sum(count.values())
    docs = documents(spark, texts).withColumnRenamed("lang", "score")
    found = {r["doc_id"]: r for r in score_texts(docs.repartition(3), F.col("doc_id") % 7 != 2).collect()}
    assert len(found) == len(texts)
    for i, own in enumerate(tokens):
        row = found[i]
        assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (len(own), sum(w in count for w in own), total)
        assert row["base_score"] == pytest.approx(sum(math.log10((count[w] + 1) / (total + len(count) + 1)) for w in own))
        assert row["score"] < 0


@pytest.fixture
def network(monkeypatch):
    monkeypatch.setattr(recurrent, "CLASSES", 3)
    network = Network.begin(np.array([50.0, 30, 20, 10, 5, 5, 2, 1]), 0)
    network.members[:, :-1] = np.random.default_rng(1).normal(0, 0.5, (8, STATE))
    return network


def test_probabilities_of_all_next_words_add_up_to_one(network):
    begin = [3, 1]
    before = log_likelihoods(network, np.array(begin), np.array([2]))[0]
    both = log_likelihoods(network, np.array([x for i in range(8) for x in (*begin, i)]), np.full(8, 3))
    assert np.exp(both - before).sum() == pytest.approx(1, abs=1e-5)
    # Texts of other sizes beside it don't change a text's score.
    alone = log_likelihoods(network, np.array([1, 2, 3]), np.array([3]))[0]
    assert log_likelihoods(network, np.array([5, 1, 2, 3, 4, 4, 4, 4, 0]), np.array([1, 3, 5]))[1] == pytest.approx(alone, abs=1e-4)


def test_gradients_match_differences(monkeypatch, network):
    ids = np.random.default_rng(2).integers(0, 8, 14)
    sizes, first = np.array([8, 6]), np.array([0, 8])
    before = np.concatenate([[0], ids[:7], [0], ids[8:13]])
    seen = {}
    monkeypatch.setattr(Learner, "change", lambda self, name, rows, gradient: seen.setdefault(name, []).append((rows, gradient)))
    Learner(network).learn(ids, before, first, sizes)
    for name in Network.WEIGHTS:
        gradient = np.zeros_like(getattr(network, name))
        for rows, change in seen[name]:
            gradient[rows] += change
        weights = getattr(network, name)
        for place in zip(*np.unravel_index(np.argsort(-np.abs(gradient), axis=None)[:5], gradient.shape)):
            losses = []
            for step in (0.01, -0.01):
                old = weights[place]
                weights[place] = old + step
                losses.append(-log_likelihoods(network, ids, sizes).sum())
                weights[place] = old
            assert gradient[place] == pytest.approx((losses[0] - losses[1]) / 0.02, rel=0.02, abs=1e-3)


def test_held_out_texts_are_more_probable_than_by_frequency(spark):
    docs = spark.read.parquet(data_dir("sf0.01") + "/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    found = score_texts(docs, ~held_out).where(held_out).agg(F.sum("score"), F.sum("base_score"), F.sum("n_tokens")).first()
    assert (found[0] - found[1]) / found[2] > 0.1


def test_every_training_text_is_learned_from_once(spark, monkeypatch):
    seen = []
    mean = recurrent.fit_network

    def fit(coded, network, words):
        texts = coded.where("train").groupBy("turn").agg(F.sum("n_tokens").alias("n")).collect()
        seen.append((words, {r["turn"]: r["n"] for r in texts}))
        return mean(coded, network, words)

    monkeypatch.setattr(recurrent, "fit_network", fit)
    docs = documents(spark, [f"text number {i}" for i in range(40)])
    score_texts(docs, F.col("doc_id") % 7 != 2)
    (words, turns), = seen
    assert set(turns) <= set(range(recurrent.ROUNDS)) and sum(turns.values()) == words


def test_scores_of_nothing(spark):
    assert score_texts(documents(spark).limit(0), F.lit(True)).isEmpty()
    rows = score_texts(documents(spark, ["a b", None]), F.lit(False)).collect()
    assert [(r["train_tokens"], r["n_known"], r["base_score"], r["score"]) for r in rows] == [(0, 0, 0.0, 0.0)] * 2
