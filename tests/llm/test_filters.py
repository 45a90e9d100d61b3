import re

from pyspark.sql import functions as F

from shoplens.llm.decontaminate import find_leaks, remove_leaks
from shoplens.llm.language import UNKNOWN, drop_unknown_languages, fit_languages, identify_languages
from shoplens.llm.licenses import TEMPLATES, find_licenses
from shoplens.llm.url_rules import judge_addresses
from shoplens.llm import decontaminate, language
from tests.llm.rows import documents, odd_texts, prose
from tests.support import data_dir

RULES = [("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/"),
         ("block", "www.example.net", "/en/x"), ("allow", "b.example.com", "/"), ("block", "com", "/shop")]


def judged(url):
    """The longest fitting rule, tried one by one."""
    host = path = ""
    if url and "://" in url:
        host, path = re.match(r"([^/?#]*)([^?#]*)", url.split("://", 1)[1]).groups()
        host = re.sub("[A-Z]+", lambda m: m[0].lower(), host)
    fits = [(len(h + p), h + p, v) for v, h, p in RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
    _, rule, verdict = max(fits, default=(0, None, "allow"))
    return host, path, rule, verdict


def test_address_rules_match_brute_force(spark):
    hosts = ["example.net", "www.example.net", "WWW.Example.NET", "notexample.net", "net", "b.example.com", "a.b.example.com",
             "example.com", "com", "x.com", "fr.org", "org.", "", "localhost:80", "example.net:80", "zz.example.net", "a-b.net"]
    urls = [f"https://{h}{p}" for h in hosts for p in ["", "/", "/en/", "/en/x?y#z", "/de/1", "/fr/", "/shop/2", "?q=/en/", "#/de/", "/a://b/c"]]
    urls += [None, "", "example.net/en/", "http:/x", "//example.net/", "a://b://c"] + urls[:5]
    pages = spark.createDataFrame([(i, u, "old", "k") for i, u in enumerate(urls)], "page_id long, url string, host string, key string")
    rules = spark.createDataFrame(RULES, "verdict string, host string, path string")
    found = judge_addresses(pages.repartition(7), rules)
    assert found.columns == ["page_id", "url", "key", "host", "path", "rule", "verdict"]
    rows = {r["page_id"]: tuple(r)[3:] for r in found.collect()}
    assert rows == {i: judged(u) for i, u in enumerate(urls)}
    assert {r["verdict"] for r in judge_addresses(pages, rules.limit(0)).collect()} == {"allow"}


def words(text):
    lower = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def leaks(text, items):
    own = words(text)
    hit, names = set(), set()
    for name, item in items:
        item = words(item)
        n = min(10, len(item))
        for a in range(len(item) - n + 1) if n else ():
            for b in range(len(own) - n + 1):
                if own[b:b + n] == item[a:a + n]:
                    hit.update(range(b, b + n))
                    names.add(str(name))
    return len(own), len(hit), sorted(names)


def test_leaks_match_brute_force_in_one_and_in_several_passes(spark, monkeypatch):
    item = prose(9, 25)
    items = [(1, item), (12, "Short item, three"), (3, None), (4, ""), (1, item), (5, "ß"), (6, prose(10, 10)), (7, "...")]
    texts = odd_texts()[:16] + [f"x {item} y", item.upper().replace(" ", "-, "), " ".join(item.split()[3:14]), " ".join(item.split()[3:12]),
                                "a short ITEM three b", f"{prose(10, 10)} {prose(10, 10)}", "Straß ß"]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    expected = {i: leaks(t, items) for i, t in enumerate(texts)}
    for size in (decontaminate.BLOCK_CHARS, 100):
        monkeypatch.setattr(decontaminate, "BLOCK_CHARS", size)
        found = find_leaks(documents(spark, texts), benchmark, ["doc_id", "row"]).collect()
        assert {r["doc_id"]: (r["n_words"], r["n_hit"], r["leak_items"]) for r in found} == expected
    assert find_leaks(documents(spark, texts), benchmark.limit(0), ["doc_id"]).where("n_hit > 0").isEmpty()


def test_leaking_documents_or_passages_are_removed(spark):
    item = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda"
    docs = documents(spark, [f"Before, {item}. After", "clean text", None])
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    assert sorted(r["doc_id"] for r in remove_leaks(docs, benchmark).collect()) == [1, 2]
    cut = remove_leaks(docs, benchmark, whole_documents=False)
    assert cut.columns == docs.columns
    assert {r["doc_id"]: r["text"] for r in cut.collect()} == {0: "Before, . After", 1: "clean text", 2: None}


def test_every_license_template_is_found_anywhere_in_a_text(spark):
    texts = [f"{prose(i, 7 * i % 90)} {text} {prose(i + 50, 3000 if i == 3 else 40)}" for i, (_, text) in enumerate(TEMPLATES)]
    found = {r["doc_id"]: r["licenses"] for r in find_licenses(documents(spark, texts)).collect()}
    assert all(name in found[i] for i, (name, _) in enumerate(TEMPLATES))
    clean = find_licenses(documents(spark, [*odd_texts(), "Released under the trees.", "The license of the MIT"]))
    assert clean.where("size(licenses) > 0").isEmpty() and clean.count() == len(odd_texts()) + 2
    assert find_licenses(documents(spark).limit(0)).isEmpty()


def test_similar_licenses_are_told_apart(spark):
    gnu = "under the terms of the GNU {} Public License as published by the Free Software Foundation, either version {} of the License, or (at your option) any later version."
    commons = "This work is licensed under a Creative Commons Attribution{} International License."
    bsd = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:
    1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.
    2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer
    in the documentation and/or other materials provided with the distribution.{}
    THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS"."""
    third = """ 3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products
    derived from this software without specific prior written permission."""
    short = "It is licensed under the GNU General Public License, version "
    expected = [
        (short + "3.", ["GPL-3.0"]), (short + "2.", ["GPL-2.0"]), (short + "1.", []),
        (short + "3 or later.", ["GPL-3.0-or-later"]), (short + "2.0 or later.", ["GPL-2.0-or-later"]),
        (f"{short}3 or later. {short}3.", ["GPL-3.0", "GPL-3.0-or-later"]), (short + "3 or the MIT License.", ["GPL-3.0"]),
        (gnu.format("General", 2), ["GPL-2.0-or-later"]), (gnu.format("General", 3), ["GPL-3.0-or-later"]),
        (gnu.format("Lesser General", 2.1), ["LGPL-2.1-or-later"]), (gnu.format("Affero General", 3), ["AGPL-3.0-or-later"]),
        (gnu.format("General", 2) + " " + gnu.format("Lesser General", 3), ["GPL-2.0-or-later", "LGPL-3.0-or-later"]),
        (commons.format(" 4.0"), ["CC-BY-4.0"]), (commons.format("-ShareAlike 4.0"), ["CC-BY-SA-4.0"]),
        (commons.format("-NonCommercial-NoDerivatives 4.0"), ["CC-BY-NC-ND-4.0"]), (commons.format(" 3.0"), []),
        (bsd.format(""), ["BSD-2-Clause"]), (bsd.format(third), ["BSD-3-Clause"]),
    ]
    texts = [f"{prose(i, 5 * i)} {text} {prose(i + 50, 40)}" for i, (text, _) in enumerate(expected)]
    texts += [text for text, _ in expected]
    found = {r["doc_id"]: r["licenses"] for r in find_licenses(documents(spark, texts)).collect()}
    assert found == dict(enumerate([names for _, names in expected] * 2))


def test_languages_of_held_out_texts(spark):
    docs = spark.read.parquet(data_dir("sf0.01") + "/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    found = identify_languages(docs.where(held_out), fit_languages(docs.where(~held_out)))
    right = found.where("lang IS NOT NULL").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.97


def test_texts_in_an_unseen_language_are_rejected(spark):
    docs = spark.read.parquet(data_dir("sf0.01") + "/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = fit_languages(docs.where(~held_out))
    foreign = [
        "Kaikki ihmiset syntyvät vapaina ja tasavertaisina arvoltaan ja oikeuksiltaan. Heille on annettu järki ja omatunto.",
        "Όλοι οι άνθρωποι γεννιούνται ελεύθεροι και ίσοι στην αξιοπρέπεια και τα δικαιώματα.",
        "Все люди рождаются свободными и равными в своем достоинстве и правах.",
        "人人生而自由,在尊严和权利上一律平等。他们赋有理性和良心,并应以兄弟关系的精神相对待。",
        prose(4, 600),
    ]
    assert drop_unknown_languages(documents(spark, foreign), model).isEmpty()
    known = identify_languages(docs.where(held_out).where("lang IS NOT NULL"), model)
    assert known.where("rejected").count() <= 0.005 * known.count()
    short = documents(spark, ["The.", "Und der.", "De la."])
    assert drop_unknown_languages(short, model).count() == 3


def test_labels_with_very_many_values_are_bounded(spark, monkeypatch):
    # Made-up labels: two languages and, as in a dirty column, hundreds of values with one text each.
    monkeypatch.setattr(language, "LANGUAGES", 5)
    monkeypatch.setattr(language, "SAMPLE_TEXTS", 60)
    rows = [(prose(i, 30), "x") for i in range(80)] + [(f"der die das {prose(i, 3)} und", "y") for i in range(70)]
    rows += [(prose(1000 + i, 9), f"value {i}") for i in range(300)]
    model = fit_languages(spark.createDataFrame(rows, "text string, lang string"))
    assert set(model.languages) <= {"x", "y", "value 0", "value 1", "value 10"} and {"x", "y"} <= set(model.languages)


def test_texts_without_letters_have_no_language(spark):
    docs = documents(spark)
    model = fit_languages(docs)
    found = {r["doc_id"]: r for r in identify_languages(docs, model).collect()}
    without = {i for i, t in enumerate(odd_texts()) if not re.search(r"[^\W\d_]", t or "")}
    assert {i for i, r in found.items() if r["lang_pred"] == UNKNOWN} == without
    assert all(0 <= r["score"] <= 1 for r in found.values())
    kept = drop_unknown_languages(docs, model)
    assert kept.columns == docs.columns and not without & {r["doc_id"] for r in kept.collect()}
    empty = identify_languages(docs, fit_languages(docs.limit(0)))
    assert {r["lang_pred"] for r in empty.collect()} == {UNKNOWN}
