"""Main text of web pages by boosted trees over the elements of the page.

A page is parsed into a tree of its block elements.  Boosted trees give each
element the probability that it belongs to the article, from how much text its
subtree holds, how much of that is links, the words in its attributes, its
depth, its position and its siblings.  Decisions are then taken for the whole
tree at once: an element can only stay if its parent stays, and the choice with
the highest likelihood, weighted by text, wins.  So no paragraph survives in a
menu, and no sentence is lost from an article because it alone looks odd.

The trees learn from pages built for the purpose: text of a bounded sample of
the pages themselves is set in many site layouts, where the role of every part
is known.  Pages with an ``article`` or ``main`` element add their own example.

The text has one line for each block of running text.  Character references are
decoded and white space becomes single blanks.  Null, empty and broken pages
give what can be read, at least an empty text.
"""

from __future__ import annotations

import html
import random
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.boosting import BoostedTrees, train_trees

#: Pages whose text the trees learn from, at most about, and pages built from it.
SAMPLE_PAGES = 300
BUILT_PAGES = 700

#: Words, and elements of a known part, that one sampled page gives, chosen at random where it has more.
SAMPLE_WORDS = 10_000
SAMPLE_ELEMENTS = 2000

#: Pages judged in one call of the trees.
PAGES_AT_ONCE = 200

TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>"
    r"|<(/?)([a-zA-Z][^\s/>]*)([^>]*)(?:>|\Z)",
    re.S,
)
END = re.compile(r"</([a-zA-Z][^\s/>]*)")
ATTRIBUTE = re.compile(r"(?:class|id|role|aria-label|itemprop|data-part)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

#: Elements whose content is not text of the page.
HIDDEN = frozenset("script style noscript template iframe textarea title svg select option button object canvas audio video annotation annotation-xml".split())
#: Of these, the ones that hold no markup: they end at their end tag alone, or with the page.
RAW = frozenset("script style noscript iframe textarea title".split())
#: Drawings, the parts of them that hold markup of the page again, and what cannot stand in them otherwise.
FOREIGN = frozenset(["svg"])
FOREIGN_PARTS = frozenset("foreignobject desc title".split())
BREAKS_OUT = frozenset(
    "b big blockquote body br center code dd div dl dt em embed h1 h2 h3 h4 h5 h6 head hr i img li menu meta nobr ol p pre"
    " ruby s small span strong strike sub sup table tt u ul var".split()
)
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike"
    " strong sub sup time tt u var wbr br input link meta source track area base col embed param nobr"
    # Formulas are read as running text.
    " math semantics mrow mi mo mn ms mtext msup msub msubsup mfrac msqrt mroot mover munder munderover mmultiscripts"
    " mtable mtr mtd mstyle mspace mpadded mphantom menclose merror mprescripts".split()
)
#: Elements inside drawings whose end tags could be taken for those of elements around them.
KEPT_FOREIGN = FOREIGN | FOREIGN_PARTS | INLINE | HIDDEN
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: What an opening element closes when it is still open, up to the nearest element that bounds it.
CLOSED_BY = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
}
BOUNDS = frozenset("ul ol dl table body html div section article".split())

#: Words in attributes that tell what a part of a page is for.
ROLES = {
    "menu": "nav navigation navbar menu breadcrumb breadcrumbs pagination pager toc tabs skip",
    "frame": "header masthead topbar footer copyright legal colophon bottom logo branding",
    "side": "sidebar side aside complementary related widget recommended recommendations trending popular rail more teaser latest",
    "advert": "ad ads advert adverts advertisement advertising sponsor sponsored promo promoted promotion banner dfp taboola outbrain",
    "notice": "cookie cookies consent gdpr notice popup modal overlay newsletter subscribe alert paywall dialog privacy toast",
    "comment": "comment comments disqus reply replies respond discussion responses reader feedback",
    "form": "form login search signup signin register contact poll",
    "share": "share sharing social follow author byline tags meta rating",
    "content": "article content post entry story main body text page prose article-body blog news",
}
ROLE_OF = {word: i for i, words in enumerate(ROLES.values()) for word in words.split()}
TAGS = ("article main", "nav menu", "header", "footer", "aside", "form fieldset dialog", "p blockquote pre", "h1", "h2 h3 h4 h5 h6",
        "ul ol dl", "li dt dd", "table tbody thead tr td th", "section", "div", "figure figcaption", "body html head")
TAG_OF = {tag: i for i, tags in enumerate(TAGS) for tag in tags.split()}


@dataclass
class Page:
    """Block elements in page order, with parents before children, and the blocks of text in them."""

    parents: list[int] = field(default_factory=list)
    tags: list[str] = field(default_factory=list)
    attributes: list[str] = field(default_factory=list)
    blocks: list[tuple[int, str, int]] = field(default_factory=list)  # element, text, characters in links


def parse(source: str) -> Page:
    """Read a page as a browser would: whatever is wrong with it, something comes out."""
    page = Page([-1], ["html"], [""])
    stack, pieces, position, linked, in_link = [0], [], 0, 0, 0
    hidden: list[str] = []  # open elements from the outermost hidden one on
    inline: Counter[str] = Counter()  # open inline elements around them
    opened: Counter[str] = Counter()  # the elements in ``stack`` but the first
    last_end = {m[1].lower(): m.start() for m in END.finditer(source)}

    def enter(node: int) -> None:
        stack.append(node)
        opened[page.tags[node]] += 1

    def leave(depth: int) -> None:
        opened.subtract(page.tags[node] for node in stack[depth:])
        del stack[depth:]

    def enter_body() -> None:
        """What stands outside head and body belongs to the body, whose tags may be left out."""
        if page.tags[stack[-1]] == "head" or len(stack) == 1:
            if "body" not in page.tags[:3]:  # only the head can come before it
                page.parents.append(0)
                page.tags.append("body")
                page.attributes.append("")
            leave(1)
            enter(page.tags.index("body"))

    def close_block() -> None:
        nonlocal linked
        text = " ".join("".join(pieces).split())
        if text:
            enter_body()
            page.blocks.append((stack[-1], text, min(linked, len(text))))
        pieces.clear()
        linked = 0

    while position < len(source):
        m = TAG.search(source, position)
        piece = source[position : m.start() if m else len(source)]
        if piece and not hidden:
            piece = html.unescape(piece) if "&" in piece else piece
            pieces.append(piece)
            linked += in_link and len(piece)
        if not m:
            break
        position = m.end()
        tag = (m[2] or m[5] or "").lower()
        if not tag:
            continue
        closing = m[1] or m[4]
        if hidden and closing:
            if tag in hidden:
                del hidden[len(hidden) - 1 - hidden[::-1].index(tag) :]
                continue
            if not inline[tag] and not opened[tag]:
                continue
            hidden.clear()  # the end of an element around them ends them too
        inner = next((i for i in range(len(hidden) - 1, -1, -1) if hidden[i] in FOREIGN | FOREIGN_PARTS), None)
        foreign = inner is not None and hidden[inner] in FOREIGN
        if foreign and tag in BREAKS_OUT:
            del hidden[inner:]
            foreign = False
        if tag in {"option", "button"} and tag in hidden:
            del hidden[hidden.index(tag) :]
        elif hidden == ["option"] and tag not in INLINE | HIDDEN:
            hidden.clear()
        if not closing and (foreign or tag in FOREIGN) and (m[3] or m[6] or "").endswith("/"):
            continue  # only here does a slash end an element
        if tag in RAW and not foreign:
            if not closing:
                end = re.compile(rf"</{re.escape(tag)}\b[^>]*(?:>|\Z)", re.I).search(source, position)
                position = end.end() if end else len(source)
            pieces.append(" ")
        elif hidden:
            if tag not in VOID and (not foreign or tag in KEPT_FOREIGN):  # drawings have very many shapes
                hidden.append(tag)
        elif tag in HIDDEN:
            # Without an end tag only an option hides what follows, up to the next option or the end of its parent.
            if not closing and (tag == "option" or last_end.get(tag, -1) >= position):
                hidden.append(tag)
            pieces.append(" ")
        elif tag in INLINE:
            if tag not in VOID:
                inline[tag] = max(0, inline[tag] + (-1 if closing else 1))
            if tag == "a":
                in_link = 0 if closing else 1
            elif tag == "br":
                pieces.append(" ")
        else:
            close_block()
            if closing:
                if opened[tag]:
                    leave(next(depth for depth in range(len(stack) - 1, 0, -1) if page.tags[stack[depth]] == tag))
                in_link = 0
                continue
            if page.tags[stack[-1]] in {"p", "h1", "h2", "h3", "h4", "h5", "h6"}:
                leave(len(stack) - 1)  # running text holds no blocks
            closed = CLOSED_BY.get(tag, ())
            for depth in range(len(stack) - 1, 0, -1) if any(opened[t] for t in closed) else ():
                if page.tags[stack[depth]] in closed:
                    leave(depth)
                    break
                if page.tags[stack[depth]] in BOUNDS:
                    break
            if tag == "body":
                enter_body()
                node = page.tags.index("body")
                page.attributes[node] = page.attributes[node] or m[3] or m[6] or ""
            elif tag == "head":
                if len(page.tags) == 1:
                    page.parents.append(0)
                    page.tags.append("head")
                    page.attributes.append("")
                    enter(1)
            elif tag not in VOID and tag != "html":
                enter_body()
                page.parents.append(stack[-1])
                page.tags.append(tag)
                page.attributes.append((m[3] or m[6] or "") if "=" in (m[3] or m[6] or "") else "")
                enter(len(page.tags) - 1)
    close_block()
    return page


def describe(page: Page) -> np.ndarray:
    """Features of every element: its subtree, attributes, depth, position and siblings."""
    count = len(page.tags)
    text, links, stops, first, paragraphs = (np.zeros(count) for _ in range(5))
    first += len(page.blocks)
    for i, (node, words, linked) in enumerate(page.blocks):
        text[node] += len(words)
        links[node] += linked
        stops[node] += words.count(".") + words.count(",")
        first[node] = min(first[node], i)
        paragraphs[node] += len(words) > 80
    own = text.copy()
    children, inside = np.zeros(count), np.zeros(count)
    for node in range(count - 1, 0, -1):
        parent = page.parents[node]
        for values in (text, links, stops, paragraphs):
            values[parent] += values[node]
        first[parent] = min(first[parent], first[node])
        children[parent] += 1
        inside[parent] += inside[node] + 1
    roles = np.zeros((count, len(ROLES)))
    above = np.zeros((count, len(ROLES) + 6))
    kinds = np.array([TAG_OF.get(tag, len(TAGS)) for tag in page.tags])
    depth = np.zeros(count)
    for node, attributes in enumerate(page.attributes):
        if attributes:
            for value in ATTRIBUTE.findall(attributes):
                for word in WORD.findall(value):
                    role = ROLE_OF.get(word.lower())
                    if role is not None:
                        roles[node, role] = 1
        if node:
            parent = page.parents[node]
            depth[node] = depth[parent] + 1
            above[node] = above[parent]
            above[node, : len(ROLES)] += roles[parent]
            if kinds[parent] < 6:
                above[node, len(ROLES) + kinds[parent]] += 1
    parents = np.maximum(page.parents, 0)
    total = max(text[0], 1.0)
    kind = np.zeros((count, len(TAGS) + 1))
    kind[np.arange(count), kinds] = 1
    size = np.maximum(text, 1)
    return np.column_stack([
        np.log1p(text), text / total, own / size, links / size, stops / size, paragraphs, np.log1p(inside), text / (inside + 1),
        children, children[parents], text / np.maximum(text[parents], 1), depth, first / max(len(page.blocks), 1), roles, above, kind,
    ])


def choose(page: Page, probability: np.ndarray) -> np.ndarray:
    """The elements that stay: the likeliest choice in which no element outlives its parent."""
    size = np.full(len(page.tags), 1.0)
    for node, words, _ in page.blocks:
        size[node] += len(words) ** 0.5
    p = np.clip(probability, 1e-4, 1 - 1e-4)
    keep, drop = size * np.log(p), size * np.log(1 - p)
    keep[0] = 0.0
    for node in range(len(page.tags) - 1, 0, -1):
        keep[page.parents[node]] += max(keep[node], drop[node])
        drop[page.parents[node]] += drop[node]
    stays = keep > drop
    stays[0] = True
    for node in range(1, len(page.tags)):
        stays[node] &= stays[page.parents[node]]
    return stays


def main_texts(sources: list[str | None], trees: BoostedTrees) -> list[str]:
    """The main text of each page, one line a block."""
    pages = [parse(source or "") for source in sources]
    features = [describe(page) for page in pages]
    scores = trees.probabilities(np.concatenate(features)) if features else np.zeros(0)
    texts, at = [], 0
    for page in pages:
        stays = choose(page, scores[at : at + len(page.tags)])
        at += len(page.tags)
        if not stays[1:].any():  # text right in the body is the article where nothing else is
            stays |= np.array([tag == "body" for tag in page.tags])
        texts.append("\n".join(words for node, words, _ in page.blocks if stays[node]))
    return texts


def build_page(texts: list[str], rng: random.Random) -> str:
    """A page in a random layout; ``data-part`` says of each part whether it is the article."""

    def words(low: int, high: int) -> str:
        own = rng.choice(texts).split()
        start = rng.randrange(max(1, len(own) - low))
        return html.escape(" ".join(own[start : start + rng.randint(low, high)]) or "text")

    def links(count: int) -> str:
        return "<ul>" + "".join(f'<li><a href="/{i}">{words(1, 5)}</a></li>' for i in range(count)) + "</ul>"

    def paragraphs(low: int, high: int) -> str:
        styles = ("{}", "{}", "<b>{}</b>", "{} <a href='/x'>{}</a> {}", "<a href='/x'>{}</a> {}", "{}<br>{}")
        filled = (rng.choice(styles).replace("{}", "%s") for _ in range(rng.randint(low, high)))
        return "".join(f"<p>{own % tuple(words(2, rng.choice([6, 25, 90])) for _ in range(own.count('%s')))}</p>" for own in filled)

    def part(tag: str, role: str, inner: str, main: int = 0) -> str:
        named = rng.random()
        name = rng.choice(ROLES[role].split())
        if tag == "div" or named < 0.5:
            name = f' {rng.choice(["class", "id"])}="{name}{rng.choice(["", "-box", "-wrap", " block", "_1"])}"'
        else:
            name = ""
        return f'<{tag}{name} data-main="{main}">{inner}</{tag}>'

    def noise() -> str:
        return rng.choice([
            lambda: part(rng.choice(["aside", "div", "section"]), "side", f"<h3>{words(1, 4)}</h3>" + rng.choice([links(5), paragraphs(1, 4)])),
            lambda: part(rng.choice(["div", "aside"]), "advert", rng.choice([words(3, 30), paragraphs(1, 2)])),
            lambda: part("div", "notice", rng.choice([words(5, 40), paragraphs(1, 2)]) + "<a href='#'>OK</a>"),
            lambda: part(rng.choice(["form", "div"]), "form", f"<label>{words(1, 4)}</label><input><p>{words(2, 20)}</p>"),
            lambda: part("div", "share", links(3)),
        ])()

    def comments() -> str:
        own = "".join(f'<{t} class="{rng.choice(["comment", "reply", "item"])}">{paragraphs(1, 3)}</{t}>' for t in ["div", "li", "article"] * 2)
        return part(rng.choice(["section", "div", "aside"]), "comment", f"<h3>{words(1, 3)}</h3>{own[: own.rfind('<')]}")

    body = f"<h1>{words(3, 12)}</h1>" * (rng.random() < 0.85)
    for _ in range(rng.choice([1, 1, 2, 4])):
        body += rng.choice(["", f"<h2>{words(1, 8)}</h2>"]) + paragraphs(1, 8)
        body += rng.choice(["", "", "", f"<ul><li>{words(3, 20)}</li><li>{words(3, 20)}</li></ul>", f"<blockquote>{words(5, 40)}</blockquote>", noise()])
    if rng.random() < 0.2:  # an article right in the body of the page
        article = re.sub(r"<(h1|h2|p|ul|blockquote)>", r'<\1 data-main="1">', body)
        if rng.random() < 0.4:
            return article
        if rng.random() < 0.5:  # its text is in no element of its own
            return f'<body data-main="1">{re.sub("</?p>", "<br>", body)}' + part("div", "frame", words(3, 30)) * (rng.random() < 0.5)
    else:
        article = part(rng.choice(["article", "article", "main", "div", "section"]), "content", body, 1)
    top = part(rng.choice(["header", "div"]), "frame", words(1, 8) + rng.choice(["", links(3)])) * (rng.random() < 0.6)
    menu = part(rng.choice(["nav", "div", "ul"]), "menu", links(rng.randint(3, 12)))
    bottom = part(rng.choice(["footer", "div"]), "frame", rng.choice(["&copy; ", ""]) + words(3, 30) + rng.choice(["", links(4)]))
    before = "".join(noise() for _ in range(rng.choice([0, 0, 1, 2])))
    after = "".join(noise() for _ in range(rng.choice([0, 0, 1, 2]))) + (comments() if rng.random() < 0.4 else "")
    if rng.random() < 0.4:
        article = f'<div class="{rng.choice(["container", "wrapper", "row", "page"])}">{article}{after}</div>'
        after = ""
    return f"<html><body>{top}{menu}{before}{article}{after}{bottom}</body></html>"


def labels(page: Page) -> np.ndarray | None:
    """1 for elements of the article, 0 for others and -1 for their common parents; None if the page doesn't tell."""
    known = np.full(len(page.tags), -1)
    for node in range(1, len(page.tags)):
        mark = re.search(r'data-main="(\d)"', page.attributes[node])
        known[node] = int(mark[1]) if mark else known[page.parents[node]]
    if (known >= 0).any():
        return known
    articles = [i for i, tag in enumerate(page.tags) if tag in {"article", "main"}]
    if len(articles) != 1:
        return None
    known[:] = 0
    known[articles[0]] = 1
    for node in range(articles[0] + 1, len(page.tags)):
        known[node] = known[page.parents[node]] and page.tags[node] not in {"nav", "aside", "form", "footer"}
    node = articles[0]
    while node:
        node = page.parents[node]
        known[node] = -1
    return known


def learn_layouts(pages: DataFrame) -> BoostedTrees:
    """Trees that tell articles from what surrounds them, from a bounded sample of ``html``."""
    rows = pages.where("html is not null").select("page_id", "html")
    share = min(1.0, SAMPLE_PAGES / max(rows.count(), 1))
    # By id and page, so that many copies of one page are never chosen together.
    chosen = rows.where(F.pmod(F.xxhash64("page_id", "html"), F.lit(1_000_000)) < share * 1_000_000)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for source in batch.column(0).to_pylist():
                page, rng = parse(source), random.Random(len(source))
                words = " ".join(words for _, words, _ in page.blocks).split()
                start = rng.randrange(max(1, len(words) - SAMPLE_WORDS))
                known = labels(page)
                own = [] if known is None else np.flatnonzero(known >= 0).tolist()
                own = sorted(rng.sample(own, SAMPLE_ELEMENTS)) if len(own) > SAMPLE_ELEMENTS else own
                features = describe(page)[own].tolist() if own else []
                rows.append((" ".join(words[start : start + SAMPLE_WORDS]), features, known[own].tolist() if own else []))
            types = (pa.string(), pa.list_(pa.list_(pa.float64())), pa.list_(pa.int32()))
            columns = [pa.array([row[i] for row in rows], kind) for i, kind in enumerate(types)]
            yield pa.RecordBatch.from_arrays(columns, names=["text", "x", "y"])

    real = chosen.select("html").mapInArrow(read, "text string, x array<array<double>>, y array<int>").collect()
    real.sort()  # whatever order the tasks end in
    rng = random.Random(0)
    texts = [row.text for row in real if row.text] or ["text"]
    x, y = ([np.array(row[i]) for row in real if row.y] for i in ("x", "y"))
    for _ in range(BUILT_PAGES):
        page = parse(build_page(texts, rng))
        known = labels(page)
        if known is not None:
            x.append(describe(page)[known >= 0])
            y.append(known[known >= 0])
    return train_trees(np.concatenate(x), np.concatenate(y).astype(float), trees=40, depth=4)


def extract_pages(pages: DataFrame, trees: BoostedTrees) -> DataFrame:
    """``page_id``, ``url`` and the main ``text`` of every page."""
    shared = pages.sparkSession.sparkContext.broadcast(trees)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), PAGES_AT_ONCE):
                own = batch.slice(at, PAGES_AT_ONCE)
                texts = pa.array(main_texts(own.column(2).to_pylist(), shared.value), pa.string())
                yield pa.RecordBatch.from_arrays([own.column(0), own.column(1), texts], names=["page_id", "url", "text"])

    return pages.select("page_id", "url", "html").mapInArrow(run, "page_id long, url string, text string")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page in ``pages.parquet``."""
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    return extract_pages(pages, learn_layouts(pages)).withColumn("n_chars", F.length("text").cast("long"))
