import hashlib
import random
import re

import pytest

from shoplens.llm import exact_duplicates as exact_duplicates_module
from shoplens.llm import near_duplicates as near_duplicates_module
from shoplens.llm.exact_duplicates import drop_exact_duplicates, exact_duplicates
from shoplens.llm.graph import connected_components
from shoplens.llm.near_duplicates import drop_near_duplicates, near_duplicates
from shoplens.llm.passages import remove_repeated_passages
from shoplens.session import materialized
from tests.llm.rows import DOCS, documents, odd_texts, prose


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text)


def test_exact_duplicates_match_brute_force(spark):
    texts = [re.sub(r"[ \t-\r]+", " ", t or "") for t in odd_texts()]
    found = {r["doc_id"]: r for r in exact_duplicates(documents(spark)).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        same = [j for j, other in enumerate(texts) if other == text]
        row = found[i]
        assert (row["keep_id"], row["group_size"], row["kept"]) == (same[0], len(same), same[0] == i)
        assert row["text_sha256"] == hashlib.sha256(text.encode()).hexdigest()


def test_one_of_repeated_rows_stays_and_null_ids_come_last(spark):
    rows = [(7, "a"), (7, "a"), (None, "a"), (None, "b"), (None, "b"), (3, "c")]
    docs = spark.createDataFrame([(i, t, "en", "s", None, "x") for i, t in rows], DOCS)
    kept = drop_exact_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((str(r["doc_id"]), r["text"]) for r in kept.collect()) == [("3", "c"), ("7", "a"), ("None", "b")]


def shingles(text, size):
    words = re.findall(r"[^ \t-\r]+", lower(text or ""))
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def groups(texts, size, percent=80):
    sets = [shingles(t, size) for t in texts]
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    return sets, group


@pytest.mark.parametrize("size", [4, 5])
def test_near_duplicates_match_brute_force(spark, size):
    r = random.Random(size)
    texts = odd_texts()
    for origin in range(6):
        words = prose(100 + origin, 120).split()
        for _ in range(12):
            copy = list(words)
            for _ in range(r.randrange(7)):
                copy[r.randrange(len(copy))] = r.choice(["new", "other", "more"])
            texts.append(" ".join(copy))
    sets, group = groups(texts, size)
    found = {r["doc_id"]: r for r in near_duplicates(documents(spark, texts), shingle_words=size).collect()}
    assert {i: r["n_shingles"] for i, r in found.items()} == {i: len(s) for i, s in enumerate(sets)}
    assert {i: r["component_id"] for i, r in found.items()} == dict(enumerate(group))
    assert all(r["kept"] == (r["component_id"] == i) for i, r in found.items())


def test_near_duplicates_keep_a_document_without_id_and_one_of_a_group(spark):
    text = prose(5, 50)
    docs = spark.createDataFrame([(None, text, None, None, None, None), (4, text, None, None, None, None), (2, text + " x", None, None, None, None)], DOCS)
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(str(r["doc_id"]) for r in kept.collect()) == ["2", "None"]


def test_components_of_chains_and_stars(spark):
    r = random.Random(0)
    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(500, i) for i in range(501, 540)]
    edges = [*chain, *star, (7, 7), (1, 2), (2, 1)]
    r.shuffle(edges)
    found = {r["id"]: r["component"] for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**{i: 100 for i in range(100, 161)}, **{i: 500 for i in range(500, 540)}, 1: 1, 2: 1}


def test_a_passage_stays_only_where_it_comes_first(spark):
    # Made-up sentences; every document has its own text around the shared passage.
    passage = " ".join(f"Shared sentence number {n} has exactly eight words." for n in ("one", "two", "three", "four", "five", "six", "seven"))
    own = [" ".join(f"Text {i} says thing {j} in its own way." for j in range(10)) for i in range(4)]
    texts = [f"{own[0]} {passage} {own[1]}", own[2], f"{passage}\n{own[3]}", f"Short start. {passage}", None, "", f"{passage} {own[2][:0]}{passage}"]
    found = {r["doc_id"]: r for r in remove_repeated_passages(documents(spark, texts)).collect()}
    assert [found[i]["text"] for i in range(6)] == [texts[0], texts[1], own[3], "Short start.", None, ""]
    assert found[6]["text"] == "" and found[6]["n_removed"] == found[6]["n_sentences"] == 14
    assert found[2]["words_removed"] == 56 and found[0]["n_removed"] == 0


def test_a_passage_repeated_within_a_document_stays_once(spark):
    passage = "The first sentence of it has ten words, it seems. The second one is here to make the passage long. And a third ends it all now."
    found = remove_repeated_passages(documents(spark, [f"{passage} Something else comes between the two. {passage}"])).first()
    assert found["text"] == f"{passage} Something else comes between the two."


@pytest.mark.parametrize("marks", [True, False])
def test_passages_are_found_within_any_text(spark, marks):
    # Each passage of 55 words stands in two documents, at different distances from a full stop.
    def words(seed, n):
        text = prose(seed, n)
        return text if marks else text.replace(".", "")

    texts = []
    for i in range(0, 120, 3):
        passage = words(i, 55)
        texts += [f"{words(i + 1, 20 + i)} {passage} {words(1000 + i, 30)}", f"{words(i + 2, 90 - i // 2)} {passage} {words(2000 + i, 40)}"]
    found = {r["doc_id"]: r for r in remove_repeated_passages(documents(spark, texts)).collect()}
    assert all(found[i]["text"] == texts[i] for i in range(0, 80, 2))
    assert all(25 <= found[i]["words_removed"] <= 55 for i in range(1, 80, 2))


def test_no_passage_of_51_words_without_full_stops_is_missed(spark):
    r = random.Random(5)

    def words(n):
        return " ".join(f"w{r.randrange(5000)}" for _ in range(n))

    texts = []
    for _ in range(1000):
        passage = words(51)
        texts += [f"{words(r.randrange(20, 60))} {passage} {words(r.randrange(20, 60))}" for _ in range(2)]
    found = remove_repeated_passages(documents(spark, texts))
    assert found.where("doc_id % 2 = 1 AND words_removed BETWEEN 25 AND 51").count() == 1000


def test_the_same_copies_stay_however_the_table_is_divided(spark, tmp_path, monkeypatch):
    # Repeated and missing ids, so that only the rows' places tell the copies apart.
    rows = [([None, 5, i][i % 3], f"text {i % 50}", "en", "s", str(i), "x") for i in range(3000)]
    spark.createDataFrame(rows, DOCS).repartition(6).write.parquet(str(tmp_path / "docs"))
    docs = spark.read.parquet(str(tmp_path / "docs"))
    expected = sorted(r["row"] for r in drop_exact_duplicates(docs).collect())
    assert len(expected) == 50
    for size in ("2k", "64m"):
        monkeypatch.setattr(exact_duplicates_module, "materialized", lambda df, size=size: (materialized(df), spark.conf.set("spark.sql.files.maxPartitionBytes", size))[0])
        assert sorted(r["row"] for r in drop_exact_duplicates(docs).collect()) == expected
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


@pytest.mark.parametrize("job", [exact_duplicates, near_duplicates, remove_repeated_passages, drop_exact_duplicates, drop_near_duplicates])
def test_empty_tables_and_odd_rows(spark, job):
    assert job(documents(spark).limit(0)).count() == 0
    assert job(documents(spark)).count() <= len(odd_texts())


def test_a_common_first_member_is_dealt_to_many_jobs(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates_module, "PAIRS_PER_TASK", 20)
    pairs = [(i, 0) for i in range(1, 3001)] + [(i, i - 1) for i in range(5001, 6001, 2)]
    jobs = near_duplicates_module._star_jobs(spark.createDataFrame(pairs, "id long, first long"), 0).collect()
    assert sorted(p for j in jobs for p in zip(j["left"], j["right"])) == sorted(pairs)
    assert max(len(j["left"]) for j in jobs) < 100
