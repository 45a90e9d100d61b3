"""The main text of web pages by text density.

Menus, link lists and notices have few characters outside links for each tag, running text
has many. Each element's density is that ratio over all it contains. The element whose
children have the largest sum of densities lies in the main text. From the page's body, the
path towards it is followed as long as all that is left aside is mostly links, so that a short
introduction, a list and text in several sections stay together. Where the path ends, link
lists before the first text are left out. The lowest density on the way is the threshold for plain
containers beside it: a sparser one without a heading, such as a copyright line or an advert in a
``div``, is no main text.

Elements that are no main text by their tag, class or id are left out beforehand. A name alone
doesn't hide an element with a large part of the page's text, nor a section about what the name
says, such as "share-prices". Nor does a form that holds most of the page.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd mark q s samp small span strike strong sub sup "
    "time tt u var wbr".split()
)
HIDDEN = frozenset(
    "head script style noscript template iframe object svg canvas nav menu aside button select textarea dialog footer header".split()
)
HIDDEN_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "disqus footer gdpr header login masthead menu modal nav navbar navigation newsletter notice notices notification "
    "pagination popup promo promoted related replies respond search share sharing sidebar signup skip social sponsor sponsored "
    "subscribe subscription toolbar widget".split()
)
# Names that can also be what a section is about, when joined to a word that is no part of a page.
TOPICS = frozenset("header menu related search share sharing skip social".split())
PARTS = frozenset(
    "area article articles bar bottom box block button buttons container content field form group icon icons inner input item items left "
    "link links list main media news outer page pages panel post posts primary products right row section site stories story "
    "this to top topics wrap wrapper".split()
)
STATES = frozenset("has hide no show with without".split())  # "has-sidebar" is said of what is beside a sidebar
REMARKS = frozenset("comment comments disqus replies respond".split())  # can be longer than the article
LARGE, LARGE_REMARKS = 0.5, 0.9  # share of the page's text outside links
MAIN = frozenset(["article", "main"])
PLAIN = frozenset("center div form section span table".split())  # containers that say nothing of what they hold
HEADINGS = frozenset(["h1", "h2", "h3"])
# An element of the key ends an open one of the value, up to an element of the second set.
CLOSES = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr", "td", "th"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
    "option": ({"option"}, {"select"}),
}
SCOPE = frozenset(["body", "html", "div", "section", "article", "main", "td", "th", "li", "table", "button", "blockquote", "aside", "header", "footer", "nav", "form"])


def hiding_names(names: str) -> set[str]:
    """The words of classes, ids and roles that mark an element as no main text."""
    found: set[str] = set()
    for name in names.split():
        words = [w for w in re.split(r"[^a-z]+", name) if w]
        marks = HIDDEN_NAMES.intersection(words)
        if marks and words[0] not in STATES and not (marks <= TOPICS and set(words) - marks - PARTS):
            found |= marks
    return found


class Page(HTMLParser):
    """The elements of a page in order, each with its parent, and its pieces of text."""

    def __init__(self, html: str) -> None:
        super().__init__(convert_charrefs=True)
        self.tags, self.parents, self.hidden = ["html"], [0], [False]
        self.named = [0.0]  # share of the page's text from which on a name doesn't hide the element; 0 without such a name
        self.in_main = [False]
        self.pieces: list[tuple[int, str | None]] = []  # element and text; None between blocks
        self.stack = [0]
        self.open = Counter()  # elements on the stack by tag
        self.feed(html)
        self.close()

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip ``<![...>`` like a browser, whatever it says."""
        return self.parse_bogus_comment(i, report)

    def parse_bogus_comment(self, i: int, report: int = 1) -> int:
        end = super().parse_bogus_comment(i, report)
        return len(self.rawdata) if end < 0 else end

    def parse_comment(self, i: int, report: int = 1) -> int:
        """A comment without an end hides the rest of the page."""
        end = super().parse_comment(i, report)
        return len(self.rawdata) if end < 0 else end

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            ends, scope = CLOSES.get(tag, ({"p"}, SCOPE))
            if any(self.open[t] for t in ends):
                for depth in range(len(self.stack) - 1, 0, -1):
                    open_tag = self.tags[self.stack[depth]]
                    if open_tag in ends:
                        self.end_from(depth)
                        break
                    if open_tag in scope:
                        break
            self.pieces.append((self.stack[-1], None))
        elif tag in ("br", "img", "wbr"):
            if tag == "br":
                self.pieces.append((self.stack[-1], " "))
            return
        if tag in VOID:
            return
        names = " ".join(v or "" for k, v in attrs if k in ("class", "id", "role")).lower()
        inside_main = self.in_main[self.stack[-1]]
        marks = hiding_names(names) if names and tag not in ("html", "body", *MAIN) else set()
        hidden = tag in HIDDEN
        # The heading of an article may stand in a header of its own.
        if inside_main and (tag == "header" or tag not in HIDDEN) and marks <= {"header"}:
            hidden, marks = False, set()
        self.tags.append(tag)
        self.in_main.append(inside_main or tag in MAIN)
        self.parents.append(self.stack[-1])
        self.hidden.append(hidden or any(k == "hidden" for k, _ in attrs))
        self.named.append(LARGE_REMARKS if marks & REMARKS else LARGE if marks or tag == "form" else 0.0)
        self.stack.append(len(self.tags) - 1)
        self.open[tag] += 1

    def end_from(self, depth: int) -> None:
        """End the innermost open elements, down to the given depth."""
        self.open.subtract(self.tags[i] for i in self.stack[depth:])
        del self.stack[depth:]

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if self.open[tag]:  # an end without a start costs nothing
            depth = len(self.stack) - 1
            while self.tags[self.stack[depth]] != tag:
                depth -= 1
            self.end_from(depth)
        if tag not in INLINE:
            self.pieces.append((self.stack[-1], None))

    def handle_data(self, data: str) -> None:
        self.pieces.append((self.stack[-1], data))


def visible_chars(page: Page, link: list[bool], in_links: bool) -> list[int]:
    """For each element, the characters it contains in links or outside them."""
    chars = [0] * len(page.tags)
    for i, text in page.pieces:
        if text and not page.hidden[i] and link[i] == in_links:
            chars[i] += len(text.strip())
    for i in range(len(chars) - 1, 0, -1):
        chars[page.parents[i]] += chars[i]
    return chars


def main_text(html: str | None) -> str:
    """The main text of a page, a line for each block; empty if there is none."""
    if not html:
        return ""
    page = Page(html)
    n = len(page.tags)
    # An element around the article is no menu, whatever its name.
    for i in range(n):
        if page.tags[i] in MAIN:
            up = page.parents[i]
            while up:
                page.hidden[up], page.named[up] = False, 0.0
                up = page.parents[up]
    link = [False] * n
    for i in range(1, n):
        page.hidden[i] |= page.hidden[page.parents[i]]
        link[i] = page.tags[i] == "a" or link[page.parents[i]]
    if any(page.named):
        chars = visible_chars(page, link, False)
        for i in range(1, n):
            page.hidden[i] |= page.hidden[page.parents[i]] or 0 < page.named[i] and chars[i] <= page.named[i] * chars[0]
    chars = visible_chars(page, link, False)
    tags = [0 if h else 1 for h in page.hidden]
    for i in range(n - 1, 0, -1):
        tags[page.parents[i]] += tags[i]
    density = [c / t if t else 0.0 for c, t in zip(chars, tags)]
    sums = [0.0] * n
    for i in range(1, n):
        sums[page.parents[i]] += density[i]
    best = max(range(n), key=lambda i: (sums[i], density[i], -i))

    path = [best]
    while path[-1]:
        path.append(page.parents[path[-1]])
    children: dict[int, list[int]] = {i: [] for i in path}
    for i in range(1, n):
        if page.parents[i] in children:
            children[page.parents[i]].append(i)
    chosen = path.pop()
    with_text = {i for i, text in page.pieces if text and text.strip()}
    headed = [t in HEADINGS for t in page.tags]
    for i in range(n - 1, 0, -1):
        headed[page.parents[i]] |= headed[i]
    threshold = min((density[i] for i in (chosen, *path)), default=0.0)
    for up, below in zip([chosen, *path[::-1]], path[::-1]):
        if not page.in_main[up]:
            for i in children[up]:
                if i != below and page.tags[i] in PLAIN and density[i] < threshold and not headed[i]:
                    page.hidden[i], chars[i] = True, 0
    for i in range(1, n):
        page.hidden[i] |= page.hidden[page.parents[i]]
    in_links = visible_chars(page, link, True)
    while path and page.tags[chosen] not in MAIN:
        aside = [i for i in children[chosen] if i != path[-1] and chars[i]]
        if chosen in with_text or any(chars[i] >= in_links[i] or page.tags[i] in HEADINGS for i in aside):
            break
        chosen = path.pop()
    if path and page.tags[chosen] not in MAIN and chosen not in with_text:
        for i in children[chosen]:
            if i == path[-1] or chars[i] and chars[i] >= in_links[i] or page.tags[i] in HEADINGS:
                break
            page.hidden[i] = True
        for i in range(1, n):
            page.hidden[i] |= page.hidden[page.parents[i]]

    inside = [i == chosen for i in range(n)]
    for i in range(1, n):
        inside[i] |= inside[page.parents[i]]
    blocks, block = [], []
    for i, text in [*page.pieces, (0, None)]:
        if text is None:
            if line := " ".join("".join(block).split()):
                blocks.append(line)
            block = []
        elif inside[i] and not page.hidden[i]:
            block.append(text)
    return "\n".join(blocks)


def extract_main_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """The columns of ``pages`` but the html, with text and n_chars added.

    ``text`` is the page's main text, one line for each block, empty if there is none or the
    html is NULL; ``n_chars`` counts its characters. A column with an added name is replaced.
    """
    added = ["text", "n_chars"]
    row = F.struct(F.lit(0).alias("_"), *[F.col(f"`{c}`") for c in pages.columns if c not in (html_col, *added)]).alias("row")
    rows = pages.select(row, F.col(html_col).cast("string").alias("html"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html.as_py()) for html in batch["html"]]
            yield pa.RecordBatch.from_arrays(
                [batch["row"], pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())], names=["row", *added]
            )

    kind = rows.schema["row"].dataType.simpleString()
    return rows.mapInArrow(run, f"row {kind}, text string, n_chars long").select("row.*", *added).drop("_")
