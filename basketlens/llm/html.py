"""Main text of web pages: boosted trees judge every element, a tree decoder settles contradictions.

A page is read into a tree of block elements. Each element is described by its tag and attribute words, by how
much text, how many links and how many blocks its subtree holds, by its depth and by its siblings. The trees give
it a chance of holding main text. Then, from the leaves up, the likeliest consistent choice is made: what lies inside
a dropped element is dropped, and an element is kept if the best choice below it outweighs dropping all of it.

The trees learn from ``PAGES`` made-up pages whose parts are known. Every page is judged by itself, in full. Text
of kept blocks has its character references decoded, white space collapsed, and one block a line. Scripts, styles
and form controls never count as text. A null or empty page, or one without main text, gives an empty string.
"""

from __future__ import annotations

import functools
import random
import re
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.llm.boosting import BoostedTrees
from basketlens.session import ship_package

PAGES = 300
BLOCKS = set("address article aside blockquote center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 "
             "h4 h5 h6 header hgroup hr li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
SILENT = set("script style template noscript title select option button textarea svg iframe object canvas audio video".split())
# An opening tag in the first column also ends an open element of the second, up to the nearest of the third.
ENDS = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
        "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"})}
FRAMING_TAGS = {"nav", "aside", "footer", "header", "form", "menu", "dialog", "fieldset"}
MAIN_TAGS = {"article", "main"}
FRAMING_WORDS = set("ad ads advert advertisement banner breadcrumb breadcrumbs comment comments reply cookie cookies consent footer form "
                    "header login masthead menu nav navbar navigation newsletter notice pager popup promo recommended related search "
                    "share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split())
MAIN_WORDS = set("article body content entry main post story text".split())
FEATURES = ["framing_tag", "main_tag", "framing_words", "main_words", "under_framing", "under_main", "heading", "item", "depth",
            "chars", "link_share", "marks", "blocks", "chars_a_block", "share_of_parent", "place", "same_siblings"]


class Page(HTMLParser):
    """Block elements of a page (``nodes``: parent, tag, words, label) and its texts (``texts``: node, text, link characters)."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.nodes: list[tuple[int, str, set[str], str | None]] = [(-1, "body", set(), None)]
        self.texts: list[tuple[int, str, int]] = []
        self.open: list[tuple[str, int]] = []  # tag and, for a block, its node
        self.buffer: list[str] = []
        self.links = self.silent = self.linked = 0
        self.node = 0
        self.feed(html)
        self.close()
        self.flush()

    def flush(self) -> None:
        text = " ".join("".join(self.buffer).split())
        if text:
            self.texts.append((self.node, text, self.linked))
        self.buffer, self.linked = [], 0

    def end_from(self, depth: int) -> None:
        for tag, node in reversed(self.open[depth:]):
            self.links -= tag == "a"
            self.silent -= tag in SILENT
            if node >= 0:
                self.flush()
                self.node = self.nodes[node][0]
        del self.open[depth:]

    def end_implied(self, ended: set[str], within: set[str]) -> None:
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] in ended:
                return self.end_from(i)
            if self.open[i][0] in within:
                return None
        return None

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("html", "head", "body"):
            return
        node = -1
        if tag in BLOCKS:
            self.end_implied({"p"}, BLOCKS - {"p"})
            if tag in ENDS:
                self.end_implied(*ENDS[tag])
            self.flush()
            if tag not in VOID:
                values = dict(attrs)
                words = set(re.findall(r"[a-z]+", " ".join(values.get(a) or "" for a in ("class", "id", "role")).lower()))
                self.nodes.append((self.node, tag, words, values.get("data-main")))
                self.node = node = len(self.nodes) - 1
        elif tag == "br":
            self.buffer.append(" ")
        if tag not in VOID:
            self.links += tag == "a"
            self.silent += tag in SILENT
            self.open.append((tag, node))

    def handle_endtag(self, tag: str) -> None:
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] == tag:
                return self.end_from(i)
            if self.open[i][1] >= 0 and tag not in BLOCKS:
                return None  # an inline end doesn't close blocks
        return None

    def handle_data(self, data: str) -> None:
        if not self.silent:
            self.buffer.append(data)
            self.linked += len(data) if self.links else 0


def describe(page: Page) -> np.ndarray:
    """``FEATURES`` of each node, its subtree's sums included."""
    n = len(page.nodes)
    chars, links, marks, blocks, before = (np.zeros(n) for _ in range(5))
    seen = 0
    for node, text, linked in page.texts:
        chars[node] += len(text)
        links[node] += linked
        marks[node] += sum(map(text.count, ".,;!?"))
        blocks[node] += 1
    out = np.zeros((n, len(FEATURES)))
    siblings: dict[tuple[int, str], int] = {}
    first_text = {node: i for i, (node, _, _) in reversed(list(enumerate(page.texts)))}
    for i in range(n - 1, 0, -1):
        parent = page.nodes[i][0]
        for sums in (chars, links, marks, blocks):
            sums[parent] += sums[i]
        siblings[parent, page.nodes[i][1]] = siblings.get((parent, page.nodes[i][1]), 0) + 1
    for i, (parent, tag, words, _) in enumerate(page.nodes):
        seen = max(seen, first_text.get(i, 0))
        before[i] = seen
        up = out[parent] if i else np.zeros(len(FEATURES))
        framing, main = tag in FRAMING_TAGS, tag in MAIN_TAGS
        bad, good = len(words & FRAMING_WORDS), len(words & MAIN_WORDS)
        out[i] = (framing, main, bad, good, up[4] or framing or (bad > 0 and not good), up[5] or main or (good > 0 and not bad),
                  tag[0] == "h" and tag[1:].isdigit(), tag in ("li", "td", "dd"), up[8] + 1, chars[i], links[i] / max(1, chars[i]),
                  marks[i] / max(1, chars[i]) * 100, blocks[i], chars[i] / max(1, blocks[i]), chars[i] / max(1, chars[parent]) if i else 1,
                  before[i] / max(1, len(page.texts)), siblings.get((parent, tag), 0))
    return out


def decode(page: Page, margins: np.ndarray) -> str:
    """The text of the likeliest choice in which nothing is kept inside a dropped element."""
    chance = np.clip(1 / (1 + np.exp(-2 * margins)), 1e-6, 1 - 1e-6)
    keep, drop = np.log(chance), np.log(1 - chance)
    kept = [True] * len(keep)
    for i in range(len(keep) - 1, 0, -1):  # children come after their parent
        kept[i] = keep[i] >= drop[i]
        parent = page.nodes[i][0]
        keep[parent] += max(keep[i], drop[i])
        drop[parent] += drop[i]
    for i in range(1, len(keep)):
        kept[i] = kept[i] and kept[page.nodes[i][0]]
    return "\n".join(text for node, text, _ in page.texts if kept[node])


def made_up_page(pick: random.Random) -> str:
    """A page with labelled parts, invented to train on: attribute ``data-main`` is 1 on main parts, else 0."""
    word = lambda: "".join(pick.choice(["an", "the", "re", "to", "mi", "sel", "der", "ou", "ti", "é"]) for _ in range(pick.randint(1, 4)))
    words = lambda a, b: " ".join(word() for _ in range(pick.randint(a, b)))
    prose = lambda: " ".join(words(2, 14).capitalize() + "." for _ in range(pick.randint(1, 8)))
    link = lambda: f'<a href="/{word()}">{words(1, 3)}</a>'
    some = lambda make, a, b: "".join(make() for _ in range(pick.randint(a, b)))

    def part(tags: str, names: str, inner: str, main: int = 0) -> str:
        tag = pick.choice(tags.split())
        name = pick.choice([*names.split(), ""])
        attribute = f' {pick.choice(["class", "id"])}="{name}"' if name and (tag == "div" or pick.random() < 0.5) else ""
        return f'<{tag}{attribute or (" class=" + names.split()[0] if tag == "div" else "")} data-main="{main}">{inner}</{tag}>'

    menu = lambda: part("nav div ul", "menu nav navbar breadcrumb", "<ul>" + some(lambda: f"<li>{link()}</li>", 2, 9) + "</ul>")
    head = lambda: part("header div", "header masthead banner", f"<div>{words(1, 4)}</div>" + menu())
    advert = lambda: part("div aside", "ad ads sponsored promo", pick.choice([words(3, 12) + ".", prose(), f"<p>{prose()}</p>"]))
    notice = lambda: part("div section", "cookie notice consent popup", f"<p>{words(5, 20)}.</p><button>{word()}</button>")
    side = lambda: part("aside div", "sidebar related widget", f"<h3>{words(1, 3)}</h3>" + some(lambda: f"<p>{link()} {words(2, 9)}</p>", 1, 5))
    form = lambda: part("form", "search login newsletter", f"<label>{words(1, 4)}</label><input><p>{words(3, 9)}</p>")
    comments = lambda: part("section div", "comments comment reply", some(lambda: f'<div class="comment"><b>{word()}</b><p>{prose()}</p></div>', 1, 6))
    foot = lambda: part("footer div", "footer", f"&copy; {words(1, 3)} &middot; {prose()}")
    paragraph = lambda: pick.choice([f"<p>{prose()}</p>"] * 6 + [f"<h2>{words(1, 6)}</h2>", f"<blockquote>{prose()}</blockquote>", f"<p>{words(1, 3)}.</p>",
                                    "<ul>" + some(lambda: f"<li>{words(2, 12)}</li>", 2, 6) + "</ul>", f"<p><b>{prose()}<br>", f"<p>{prose()} {link()}</p>"])
    inside = lambda: pick.choice([""] * 8 + [advert(), side()])
    title = pick.choice(["<h1>{}</h1>"] * 3 + ['<header data-main="1"><h1>{}</h1></header>', ""]).format(words(1, 12))
    text = title + some(paragraph, 1, 7) + inside() + some(paragraph, 0, 7)
    # Many pages don't name the place of their text, or have it right in the body.
    main = (part("article article main div", "content article post entry story", text, 1) if pick.random() < 0.6 else
            pick.choice(["{}", '<div data-main="1">{}</div>', '<section data-main="1">{}</section>']).format(text))
    maybe = lambda make, chance: make() if pick.random() < chance else ""
    page = (maybe(notice, 0.3) + maybe(head, 0.4) + maybe(menu, 0.6) + maybe(advert, 0.5) + maybe(side, 0.2) + main + maybe(advert, 0.2)
            + maybe(comments, 0.4) + maybe(side, 0.4) + maybe(form, 0.4) + maybe(foot, 0.8))
    return f"<body>{page}</body>" if pick.random() < 0.6 else f'<body><div class="{pick.choice(["wrapper", "page", "container"])}" data-main="1">{page}</div></body>'


def labels(page: Page) -> list[int]:
    """1 for each node that holds main text, from its own or its nearest labelled ancestor's ``data-main``."""
    out = []
    for parent, _, _, own in page.nodes:
        out.append(int(own) if own is not None else out[parent] if parent >= 0 else 1)
    return out


@functools.lru_cache(maxsize=4)
def fitted(application: str, pages: int = PAGES) -> BoostedTrees:
    """Trees over the elements of made-up pages; fitted once per application."""
    pick, rows = random.Random(11), []
    for _ in range(pages):
        page = Page(made_up_page(pick))
        rows += [[*map(float, f), float(y)] for f, y in list(zip(describe(page), labels(page)))[1:]]
    table = SparkSession.getActiveSession().createDataFrame(rows, ", ".join(f"{f} double" for f in [*FEATURES, "label"]))
    return BoostedTrees.fit(table, FEATURES, "label")


def main_texts(pages: list[str | None], trees: BoostedTrees) -> list[str]:
    """Main text of each page; elements of all pages are judged together."""
    read = [Page(html or "") for html in pages]
    features = [describe(page) for page in read]
    margins = trees.margins(np.concatenate(features)) if features else np.zeros(0)
    cut = np.cumsum([0, *map(len, features)])
    return [decode(page, margins[a:b]) for page, a, b in zip(read, cut, cut[1:])]


def extract_main_text(pages: DataFrame, html: str = "html", name: str = "text") -> DataFrame:
    """``pages`` with the main text of ``html`` in ``name``."""
    spark = pages.sparkSession
    ship_package(spark)
    trees = fitted(spark.sparkContext.applicationId)

    @F.pandas_udf("string")
    def extract(column: pd.Series) -> pd.Series:
        out: list[str] = []
        for i in range(0, len(column), 200):
            out += main_texts([h if isinstance(h, str) else None for h in column.iloc[i:i + 200]], trees)
        return pd.Series(out, dtype=object)

    return pages.withColumn(name, extract(html))
