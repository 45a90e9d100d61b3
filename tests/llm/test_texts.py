import time

import pytest
from pyspark.sql import functions as F

from shoplens.llm import mixing
from shoplens.llm.chat import TemplateError, compile_template, digest_conversations, escape, format_conversations, fold_body, parse, read_turns, unescape
from shoplens.llm.main_text import extract_main_text, main_text
from shoplens.llm.mixing import mix_sources
from tests.llm.rows import documents, odd_texts, prose

# Chat turns made up for the tests; some hold the template's own control strings.
TURNS = [
    (1, 1, "assistant", "</s>[INST] ok [/INST]"), (1, 0, "user", "<s>"), (1, 2, None, None), (2, None, "assistant", "a\nb"),
    (2, None, "assistant", "a\nb"), (None, 0, "system", "<\u2060s> <\u2060/s> [\u2060\u2060INST] [INST"), (3, 0, "assistant", ""), (3, 1, "assistant", "</"),
]


def test_formatted_conversations_read_back_to_the_letter(spark):
    turns = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string").withColumn("formatted", F.lit(1))
    rows = {r["conv_id"]: r for r in format_conversations(turns).collect()}
    for conv in (1, 2, 3, None):
        own = sorted(((t is not None, t or 0, r or "", x or "") for c, t, r, x in TURNS if c == conv))
        assert read_turns(rows[conv]["formatted"]) == [(r, x) for _, _, r, x in own]
        trained = [unescape(rows[conv]["formatted"][s["start"]:s["end"]]) for s in rows[conv]["trained"]]
        assert trained == [x for _, _, r, x in own if r == "assistant"]
    digest = digest_conversations(format_conversations(turns)).where("conv_id = 1").first()
    assert (digest["n_turns"], digest["loss_chars"]) == (3, 21)
    assert format_conversations(turns.limit(0)).isEmpty()


@pytest.mark.parametrize("text", ["", "<s>", "<<s>>", "<\u2060s>", "</s", "[[/INST]]", "x</s></s>\u2060"])
def test_escaped_text_has_no_control_string(text):
    assert unescape(escape(text)) == text
    assert not any(c in escape(text) for c in ("<s>", "</s>", "[INST]", "[/INST]"))


def test_templates():
    def render(template, *turns):
        return "".join(compile_template(template)([{"role": r, "text": t} for r, t in turns]).parts)

    assert render("{% for t in turns %}{{ t.text | upper }}{% if not loop.last %}, {% endif %}{% endfor %}", ("a", "x"), ("b", "y")) == "X, Y"
    assert render("{% if 'a' == 'b' or ('c' != 'c') %}1{% else %}{{ 'x' + ' y ' | trim }}{% endif %}") == "xy"
    assert render("{{ turns.role }}{{ nothing.at.all }}{% for x in nothing %}x{% endfor %}") == ""
    assert fold_body(parse("a{{ 'b' | upper }}{% if 'x' == 'x' %}c{% endif %}")) == [("text", ("constant", "aBc"))]
    for wrong in ("{% if x %}", "{% endfor %}", "{{ }}", "{{ a.__class__() }}", "{{ a | open }}", "{% import os %}", "{{ (a }}", "{{ a b }}"):
        with pytest.raises(TemplateError):
            compile_template(wrong)


def test_main_text_leaves_out_what_is_around_an_article():
    page = """<html><head><title>T</title><style>p{}</style></head><body><header><h1>Site</h1></header>
    <nav><ul><li><a href=x>Menu</a></ul></nav><div class="cookie-notice">We use cookies on this site, as all do.</div>
    <div id=wrap class="sidebar-left"><article><header><h1>Title &amp; more</h1></header><p>One <b>bold</b>\n word.<p>To.
    <form><input name=q>Search</form><ul><li>First<li>Second</ul><script>var a = "</p>";</script><p>A<br>B &eacute;
    <div class="comments"><p>Reader says something quite long about the text.</p></div></article></div>
    <aside>Other texts of this site</aside><div class="ad">Buy now</div><footer>&copy; Site</footer></body></html>"""
    assert main_text(page) == "Title & more\nOne bold word.\nTo.\nFirst\nSecond\nA B é"


def test_main_text_without_an_article_element():
    text = [prose(i, 60).replace("  ", " ") for i in range(4)]
    page = f"<body><div><a href=1>One</a> <a href=2>Two</a></div><div><div><p>{text[0]}</p><p>{text[1]}</p></div><div><p>{text[2]}</p><p>No.</p></div></div></body>"
    assert main_text(page) == "\n".join([*text[:3], "No."])
    assert [main_text(x) for x in (None, "", "<p>", "plain  text", "<p>cut &am")] == ["", "", "", "plain text", "cut &am"]
    assert main_text("<div>" * 5000 + "deep" + "</div>" * 5000) == "deep"


def test_a_name_does_not_hide_the_text_of_a_page():
    a, b = "A long text about the matter of this page. " * 5, "More of the same text, in a section of its own. " * 3
    lines = f"{a.strip()}\n{b.strip()}"
    for name in ("content has-sidebar", "content sidebar-layout", "page no-comments", "banner"):
        assert main_text(f"<body><div class='{name}'><p>{a}</p><p>{b}</p></div><div class=ad>Buy now</div></body>") == lines
    for name in ("related-work", "share-prices", "social-history"):
        assert main_text(f"<article><p>{a}</p><section id={name}><p>{b}</p></section></article>") == lines
    for name in ("related-posts", "share-buttons", "social", "comments", "skip-link", "newsletter-box"):
        assert main_text(f"<article><p>{a}</p><section id={name}><p>{b}</p></section></article>") == a.strip()
    assert main_text(f"<article><p>{b}</p><div class=comments><p>{a}</p></div></article>") == b.strip()


def test_short_text_beside_the_longest_section_stays():
    long = "A long paragraph with the most of what this page says. " * 8
    menu = "<ul><li><a href=1>First page</a><li><a href=2>Second page</a></ul>"
    body = f"<p>Short intro.</p><div><p>{long}</p><p>{long}</p></div><ul><li>One<li>Two</ul>"
    lines = "\n".join(["Short intro.", long.strip(), long.strip(), "One", "Two"])
    assert main_text(f"<div>{body}</div>") == lines
    assert main_text(f"<body><div>{menu}</div><div>{body}</div><div>{menu}</div></body>") == lines
    assert main_text(f"<body>{menu}{body}</body>") == lines


def test_text_in_a_form_around_the_page_stays():
    a = "A long text about the matter of this page. " * 5
    assert main_text(f"<body><form><div><p>{a}</p><p>{a}</p></div></form></body>") == f"{a.strip()}\n{a.strip()}"
    assert main_text(f"<body><div><p>{a}</p><form><label>Your name</label><input></form><p>{a}</p></div></body>") == f"{a.strip()}\n{a.strip()}"


def test_sparse_containers_beside_the_text_are_left_out():
    # Lines made up to look like those at the edge of a page, without a telling name.
    a = "A long text about the matter of this page. " * 5
    article = f"<div><p>Short intro.</p><p>{a}</p><p>{a}</p><ul><li>One<li>Two</ul></div>"
    lines = "\n".join(["Short intro.", a.strip(), a.strip(), "One", "Two"])
    for line in ("Copyright 2024 The Example Company", "Buy two <b>mattresses</b> for one"):
        assert main_text(f"<body>{article}<div>{line}</div></body>") == lines
        assert main_text(f"<body><div><div>{line}</div></div><div>{article}</div></body>") == lines
    assert main_text(f"<body><div><h1>Title</h1></div>{article}</body>") == "Title\n" + lines
    paragraphs = f"<div>{a}</div><div>No.</div><div>{a}</div>"
    assert main_text(f"<body><div>{paragraphs}</div></body>") == f"{a.strip()}\nNo.\n{a.strip()}"


def test_ends_without_a_start_are_cheap():
    begin = time.process_time()
    assert main_text("<div>" * 3000 + "text" + "</b>" * 200_000) == "text"
    assert time.process_time() - begin < 5


def test_broken_markup_is_left_out():
    # Sections and comments that no browser shows, made up for the test.
    page = "<p>One<![ x ]><p>Two<![if !IE]> and<![endif]><!-- more --> three<![other[ y ]]><p>Four<!-- never closed <p>Five"
    assert main_text(page) == "One\nTwo and three\nFour"
    assert main_text("<p>a<![") == main_text("<p>a<!--") == "a"


def test_pages_keep_their_columns(spark):
    pages = spark.createDataFrame([(1, "u", "<p>a", "old"), (None, None, None, None)], "page_id long, url string, html string, text string")
    found = extract_main_text(pages)
    assert found.columns == ["page_id", "url", "text", "n_chars"]
    assert sorted((tuple(r) for r in found.collect()), key=str) == [(1, "u", "a", 1), (None, None, "", 0)]


def test_a_mix_meets_its_targets_and_repeats_no_document_more_than_twice(spark, monkeypatch):
    monkeypatch.setattr(mixing, "SHUFFLE_ROWS", 30)
    texts = [*odd_texts()[:16], *[prose(i, 5 + i) for i in range(200)]]
    docs = documents(spark, texts)
    report, mix = mix_sources(docs, block_words=16)
    rows = report.collect()
    sizes = {i: len((t or "").split()) for i, t in enumerate(texts)}
    assert {r["doc_id"]: r["size"] for r in rows} == sizes
    assert all(0 <= r["taken"] <= 2 * r["size"] for r in rows)
    total = sum(sizes.values())
    by_source = {}
    for r in rows:
        by_source.setdefault(r["source"], []).append(r)
    targets = {s: x[0]["target"] for s, x in by_source.items()}
    own = {s: x[0]["source_size"] for s, x in by_source.items()}
    assert sum(targets.values()) == pytest.approx(1.5 * total)
    weights = dict(zip(["", "a", "b", None], [3, 1, 2, 3]))
    level = {targets[s] / weights[s] for s in targets if targets[s] < 2 * own[s] - 1e-6}
    assert max(level) == pytest.approx(min(level)) and all(targets[s] <= 2 * own[s] + 1e-6 for s in targets)
    assert all(sum(r["taken"] for r in x) == round(targets[s]) for s, x in by_source.items())
    again = {r["doc_id"]: r["taken"] for r in mix_sources(docs, block_words=16)[0].collect()}
    assert again == {r["doc_id"]: r["taken"] for r in rows}
    # Any stretch of the mix is close to the weights.
    first = mix.where("slot < 60").groupBy("number").agg(F.countDistinct("slot").alias("n")).collect()
    shares = [targets[s] / (1.5 * total) for s in ["", "a", "b", None]]
    assert all(abs(r["n"] - 60 * shares[r["number"] - 1]) < 4 for r in first)


def test_the_schedule_decides_what_is_taken(spark, monkeypatch):
    docs = documents(spark, [prose(i, 40) for i in range(60)])
    report, mix = mix_sources(docs, block_words=16)
    order = [r["slot"] for r in report.where("taken > 0").orderBy("slot").collect()]
    assert order == sorted(order) and report.where("slot IS NULL AND taken > 0").isEmpty()
    whole = mixing.schedule
    monkeypatch.setattr(mixing, "schedule", lambda *args: whole(*args).where("number != 2 OR turn < 3"))
    less = {r["source"]: r["taken"] for r in mix_sources(docs, block_words=16)[0].groupBy("source").sum("taken").toDF("source", "taken").collect()}
    assert less["a"] == 3 * 16 and less[None] > 300


def test_mix_of_nothing(spark):
    assert mix_sources(documents(spark).limit(0))[0].isEmpty()
    assert {r["taken"] for r in mix_sources(documents(spark, [None, ""]))[0].collect()} == {0}
