"""Main text of web pages, by wrapper induction.

Pages of one host share a layout. Their element trees are aligned by simple tree
matching into one wrapper tree per host, which holds the common places of its pages.
Every page is aligned with it to count how many pages have each place and each text
there; a place too rare for the wrapper is counted by its path of elements. Places with
constant text are template; places whose text varies are slots for content. The text in
the content slots of a page is its main text. Menus, forms,
adverts and the like, whose text may vary too, are known by their elements and class
names. An element is template by its tag in every wrapper, but by its class name only
where it does not hold most of the page's varying text: layouts name what they have or
lack, as in "has-sidebar".
"""

from __future__ import annotations

import hashlib
import json
import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.llm.common import saved

#: Elements that never hold main text, and words in class, id or role that mark such parts.
TEMPLATE_TAGS = {"head", "script", "style", "noscript", "template", "nav", "header", "footer", "aside", "form",
                 "button", "select", "textarea", "iframe", "svg", "dialog", "menu", "object", "canvas", "title"}
TEMPLATE_WORDS = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|promo\w*|sponsor\w*|nav\w*|menu|breadcrumbs?|header|footer|sidebar|aside|"
    r"cookies?|consent|gdpr|notice|alert|popup|modal|newsletter|subscribe|signup|"
    r"login|social|share|sharing|related|recommended|search|pagination|pager|toolbar|widget|copyright)(?:$|[\s_-])", re.I)
#: Words that mark discussions, which may be longer than the text they follow.
DISCUSSION_WORDS = re.compile(r"(?:^|[\s_-])(?:comments?|respond|replies|disqus)(?:$|[\s_-])", re.I)
MAIN_TAGS = {"article", "main"}
#: Elements whose class names say nothing about their text.
WHOLE_TAGS = {"html", "body", *MAIN_TAGS}
BLOCK_TAGS = {"address", "article", "blockquote", "body", "center", "dd", "details", "div", "dl", "dt", "fieldset",
              "figcaption", "figure", "h1", "h2", "h3", "h4", "h5", "h6", "hr", "html", "li", "main", "ol", "p", "pre",
              "section", "summary", "table", "tbody", "td", "tfoot", "th", "thead", "tr", "ul", *TEMPLATE_TAGS}
VOID_TAGS = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: Elements that an opening tag of the key closes, unless one of the second set lies between.
CLOSES = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
          "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
          "option": ({"option"}, {"select"})}

#: A place is template when its text is the same on this share of the host's pages, and on two at least.
CONSTANT_SHARE = 0.5
#: Different places that a wrapper keeps under one element; texts in rarer ones are counted by their path.
PLACES = 64
#: Texts that a task counts before it passes the counts on.
COUNTED_TOGETHER = 200_000
#: Wrappers of all hosts are sent to every executor up to this size; more are joined by a shuffle.
BROADCAST_BYTES = 16 << 20


#: Text within an article is template only if it is the same on this many pages.
REPEATED_IN_ARTICLES = 3
#: Levels of elements that trees keep; what lies deeper belongs to the element there.
DEEPEST = 100


class Node:
    """An element: its label (tag and class), children, and runs of its own text with their order on the page.

    ``marked`` elements are template; ``named`` ones ("template" or "discussion") may be, by their class names.
    """

    __slots__ = ("tag", "label", "marked", "named", "children", "texts")

    def __init__(self, tag: str, label: str, marked: bool, named: str = ""):
        self.tag, self.label, self.marked, self.named = tag, label, marked, named
        self.children: list[Node] = []
        self.texts: list[int] = []


class PageTree(HTMLParser):
    """Tree of the block elements of a page.

    ``blocks`` lists the texts between block boundaries, in page order. Inline elements
    do not interrupt a block. Tags that a page leaves open or closes twice are borne.
    """

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.root = Node("", "", False)
        self.path, self.inline, self.blocks, self.piece = [self.root], [], [], []
        self.feed(html)
        self.close()
        self._end_block()

    def _end_block(self) -> None:
        text = " ".join("".join(self.piece).split())
        self.piece = []
        if text:
            self.path[-1].texts.append(len(self.blocks))
            self.blocks.append(text)

    def updatepos(self, i: int, j: int) -> int:
        return j  # line numbers are not needed

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if not attrs and tag not in BLOCK_TAGS and tag not in TEMPLATE_TAGS and tag != "br":
            return
        found = dict(attrs)
        names = f"{found.get('class') or ''} {found.get('id') or ''} {found.get('role') or ''}" if attrs else ""
        hidden = "hidden" in found or found.get("aria-hidden") == "true"
        marked, named = tag in TEMPLATE_TAGS or hidden, ""
        if names.strip() and not marked and tag not in WHOLE_TAGS:
            named = "discussion" if DISCUSSION_WORDS.search(names) else "template" if TEMPLATE_WORDS.search(names) else ""
        if tag == "br":
            self.piece.append(" ")
        if tag not in BLOCK_TAGS and not ((marked or named) and tag not in VOID_TAGS):
            return
        self._end_block()
        if tag in VOID_TAGS:
            return
        if self.path[-1].tag == "p":
            self.path.pop()
        closed, limit = CLOSES.get(tag, ((), ()))
        for i in range(len(self.path) - 1, 0, -1):
            if self.path[i].tag in limit:
                break
            if self.path[i].tag in closed:
                del self.path[i:]
                break
        node = Node(tag, f"{tag}.{found.get('class') or ''}"[:80], marked, named)
        if len(self.path) <= DEEPEST:
            self.path[-1].children.append(node)
        elif not marked:
            node.texts = self.path[-1].texts
        self.path.append(node)

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID_TAGS and self.path[-1].tag == tag:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        for i in range(len(self.path) - 1, 0, -1):
            if self.path[i].tag == tag:
                self._end_block()
                del self.path[i:]
                return

    def handle_data(self, data: str) -> None:
        self.piece.append(data)


def _mark(text: str) -> str:
    return hashlib.blake2b(text.encode("utf-8", "replace"), digest_size=6).hexdigest()


def as_wrapper(node: Node, blocks: list[str] | None = None) -> list:
    """A page as a wrapper: [label, pages, {text mark: pages}, children]; like siblings next to each other share a place.

    Without ``blocks`` it has places only.
    """
    text = " ".join(blocks[i] for i in node.texts) if blocks else ""
    children: list = []
    for child in node.children:
        if child.marked:
            continue
        place = as_wrapper(child, blocks)
        if children and children[-1][0] == place[0]:
            children[-1] = merge(children[-1], place, 1)
        else:
            children.append(place)
    return [node.label, 1, {_mark(text): 1} if text else {}, children]


def align(one: list[str], other: list[str], value) -> list[tuple[int, int]]:
    """Simple tree matching of two lists of siblings: the ordered pairs with the greatest total value."""
    best = [[0] * (len(other) + 1) for _ in range(len(one) + 1)]
    for i in range(len(one)):
        for j in range(len(other)):
            match = best[i][j] + value(i, j) if one[i] == other[j] else 0
            best[i + 1][j + 1] = max(best[i][j + 1], best[i + 1][j], match)
    i, j, pairs = len(one), len(other), []
    while i and j:
        if best[i][j] == best[i - 1][j]:
            i -= 1
        elif best[i][j] == best[i][j - 1]:
            j -= 1
        else:
            i, j = i - 1, j - 1
            pairs.append((i, j))
    return pairs[::-1]


def matched(one: list, other: list) -> int:
    """Elements that two trees with the same root label have in common, root included."""
    a, b = one[3], other[3]
    return 1 + sum(matched(a[i], b[j]) for i, j in align([x[0] for x in a], [x[0] for x in b], lambda i, j: 1))


def merge_children(one: list, other: list, together: int = 0) -> list:
    """Children of two aligned elements in one order; places without a partner are kept, the most common ones at least."""
    pairs = align([x[0] for x in one], [x[0] for x in other], lambda i, j: matched(one[i], other[j]))
    out, i, j = [], 0, 0
    for a, b in [*pairs, (len(one), len(other))]:
        out += [*one[i:a], *other[j:b]]
        if a < len(one):
            out.append(merge(one[a], other[b], together))
        i, j = a + 1, b + 1
    if len(out) > PLACES:
        keep = sorted(range(len(out)), key=lambda k: -out[k][1])[:PLACES]
        out = [out[k] for k in sorted(keep)]
    return out


def merge(one: list, other: list, together: int = 0) -> list:
    """Wrapper of the pages of two wrappers; ``together`` sets the page count where both are parts of one page."""
    marks = dict(one[2])
    for mark, pages in other[2].items():
        marks[mark] = together or marks.get(mark, 0) + pages
    return [one[0], together or one[1] + other[1], marks, merge_children(one[3], other[3], together)]


def constants(wrapper: list) -> list:
    """A wrapper without the texts that vary."""
    label, pages, marks, children = wrapper
    same = {mark: n for mark, n in marks.items() if n >= 2 and n >= CONSTANT_SHARE * pages}
    return [label, pages, same, [constants(child) for child in children]]


def placed(node: Node, place: list | None, path: str) -> Iterator[tuple[Node, list | None, str]]:
    """Children of an element that are not marked, each with its place in the wrapper, if it has one, and its path.

    A path has the number of each place, and the label of each element without one.
    """
    runs: list[list[Node]] = []
    for child in node.children:
        if child.marked:
            continue
        if runs and runs[-1][0].label == child.label:
            runs[-1].append(child)
        else:
            runs.append([child])
    places = place[3] if place else []
    pairs = dict(align([r[0].label for r in runs], [p[0] for p in places], lambda i, j: 1 + places[j][1])) if places else {}
    for i, run in enumerate(runs):
        own, below = (places[pairs[i]], f"{path}\0{pairs[i]}") if i in pairs else (None, f"{path}\0{run[0].label}")
        for child in run:
            yield child, own, below


def texts_by_place(page: PageTree, wrapper: list) -> tuple[set[tuple[str, str]], set[tuple[str, str]]]:
    """Marks of the places of a page and of the texts in them: those in the wrapper, and those too rare for it.

    Each place also comes once with an empty text, which stands for the page itself.
    """
    common: set[tuple[str, str]] = set()
    rare: set[tuple[str, str]] = set()
    left: list[tuple[Node, list | None, str]] = [(page.root, wrapper, "")]
    while left:
        node, place, path = left.pop()
        if node.texts:
            at = _mark(path)
            (common if place else rare).update(((at, ""), (at, _mark(" ".join(page.blocks[i] for i in node.texts)))))
        left.extend(placed(node, place, path))
    return common, rare


def with_texts(wrapper: list, texts: dict[str, dict[str, int]], path: str = "") -> list:
    """A wrapper with the given constant texts, {mark of the path: {text mark: pages}}."""
    label, pages, _, children = wrapper
    return [label, pages, texts.get(_mark(path), {}), [with_texts(c, texts, f"{path}\0{i}") for i, c in enumerate(children)]]


def main_text(page: PageTree, wrapper: list, rare: dict[tuple[str, str], int] | None = None) -> str:
    """Text of the content slots of a page.

    ``rare`` has the constant texts of places that the wrapper lacks, by the marks of path and text.
    Where articles and main elements hold most of the text in slots, only those in them count. A page
    all of whose text is template, such as one that its host has twice, keeps what is not marked so.
    """
    return _slot_text(page, wrapper, rare or {}) or _slot_text(page, None, {})


def _slot_text(page: PageTree, wrapper: list | None, rare: dict[tuple[str, str], int]) -> str:
    kept: list[tuple[int, bool, bool]] = []
    parts: list[tuple[str, int, int]] = []

    def walk(node: Node, place: list | None, path: str, inside: bool) -> None:
        if node.marked:
            return
        inside, start = inside or node.tag in MAIN_TAGS, len(kept)
        if node.texts:
            same = 0
            if place or rare:
                mark = _mark(" ".join(page.blocks[i] for i in node.texts))
                same = place[2].get(mark, 0) if place else rare.get((_mark(path), mark), 0)
            if same < (REPEATED_IN_ARTICLES if inside else 1):
                kept.extend((i, inside, node.tag == "h1") for i in node.texts)
        for child, own, below in placed(node, place, path):
            walk(child, own, below, inside)
        if node.named:
            parts.append((node.named, start, len(kept)))

    walk(page.root, wrapper, "", False)
    stays = [True] * len(kept)
    titles = list(accumulate((title for _, _, title in kept), initial=0))
    # Discussions apart from the title go first, so that a long one does not make the text before it look small.
    for named, start, end in parts:
        if named == "discussion" and titles[-1] > titles[end] - titles[start] == 0:
            stays[start:end] = [False] * (end - start)
    sizes = list(accumulate((len(page.blocks[x[0]]) * stay for x, stay in zip(kept, stays, strict=True)), initial=0))
    for _, start, end in parts:
        if 2 * (sizes[end] - sizes[start]) <= sizes[-1]:
            stays[start:end] = [False] * (end - start)
    slots = sorted(x[:2] for x, stay in zip(kept, stays, strict=True) if stay)
    within, whole = (sum(len(page.blocks[i]) for i, inside in slots if inside or every) for every in (False, True))
    main = 2 * within >= whole
    return "\n".join(page.blocks[i] for i, inside in slots if inside or not main)


def host_of(url: Column) -> Column:
    """Host of an address in lower case; "" for null or none."""
    return F.lower(F.coalesce(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1), F.lit("")))


def host_layouts(pages: DataFrame) -> DataFrame:
    """The common places of each ``host`` as a wrapper in JSON, from all its pages (``host``, ``html``).

    A task merges the pages it reads into one wrapper per host. Wrappers have a bounded
    size, so merging those of all tasks, in two steps, is light even for a host with most pages.
    """

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, list] = {}
        for batch in batches:
            for host, html in zip(batch["host"].to_pylist(), batch["html"], strict=True):
                wrapper = as_wrapper(PageTree(html.as_py() or "").root)
                found[host] = merge(found[host], wrapper) if host in found else wrapper
        yield pa.RecordBatch.from_pydict({"host": list(found), "wrapper": [json.dumps(w) for w in found.values()]},
                                         schema=pa.schema([("host", pa.string()), ("wrapper", pa.string())]))

    def combine(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        host, total = None, None
        for batch in rows:
            for name, wrapper in zip(batch["host"].to_pylist(), batch["wrapper"].to_pylist(), strict=True):
                host, total = name, merge(total, json.loads(wrapper)) if total else json.loads(wrapper)
        yield pa.RecordBatch.from_pydict({"host": [host], "wrapper": [json.dumps(total)]})

    schema = "host string, wrapper string"
    parts = pages.select("host", "html").mapInArrow(learn, schema).withColumn("part", F.spark_partition_id() % 64)
    parts = parts.groupBy("host", "part").applyInArrow(combine, schema)
    return parts.groupBy("host").applyInArrow(combine, schema)


def sent_if_light(df: DataFrame, column: str) -> DataFrame:
    """``df``, marked for broadcast when the texts of ``column`` have at most ``BROADCAST_BYTES`` together."""
    size = df.agg(F.sum(F.length(column))).first()[0] or 0
    return F.broadcast(df) if size <= BROADCAST_BYTES else df


def constant_texts(pages: DataFrame, layouts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Texts that stay the same, counted over all pages (``host``, ``html``, ``page``, a hash of both).

    Returns the wrapper of each ``host`` with the constant texts of its places, and for each ``page`` with
    constant texts in places that the wrapper lacks, these texts (``rare``), both as JSON. Pages with the
    same hash count once in such places, so that a page which its host has twice is no template.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, list] = {}
        seen: Counter = Counter()

        def counted() -> pa.RecordBatch:
            columns = list(zip(*seen, strict=True)) or [[]] * 4
            kinds = [pa.string(), pa.string(), pa.string(), pa.int64()]
            out = [*(pa.array(c, k) for c, k in zip(columns, kinds, strict=True)), pa.array(list(seen.values()), pa.int64())]
            seen.clear()
            return pa.RecordBatch.from_arrays(out, ["host", "place", "mark", "page", "pages"])

        for batch in batches:
            for host, html, page, wrapper in zip(*(batch[c].to_pylist() for c in ("host", "html", "page", "wrapper")), strict=True):
                if wrapper not in known:
                    known = {wrapper: json.loads(wrapper), **dict(list(known.items())[:63])}
                common, rare = texts_by_place(PageTree(html or ""), known[wrapper])
                seen.update((host, *key, None) for key in common)
                seen.update((host, *key, page) for key in rare)
                if len(seen) >= COUNTED_TOGETHER:
                    yield counted()
        yield counted()

    place = ["host", "place"]
    seen = saved(pages.join(sent_if_light(layouts, "wrapper"), "host").select("host", "html", "page", "wrapper").mapInArrow(
        count, "host string, place string, mark string, page bigint, pages bigint"))
    rare = seen.filter("page is not null").select(*place, "mark", "page").distinct()

    def constant(counts: DataFrame) -> DataFrame:
        same = counts.filter((F.col("mark") != "") & (F.col("pages") >= 2))
        had = counts.filter("mark = ''").select(*place, F.col("pages").alias("had"))
        return same.join(had, place).filter(F.col("pages") >= CONSTANT_SHARE * F.col("had")).drop("had")

    common = constant(seen.filter("page is null").groupBy(*place, "mark").agg(F.sum("pages").alias("pages")))
    texts = common.groupBy("host").agg(F.to_json(F.collect_list(F.struct("place", "mark", "pages"))).alias("texts"))

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for wrapper, texts in zip(batch["wrapper"].to_pylist(), batch["texts"].to_pylist(), strict=True):
                found: dict[str, dict[str, int]] = {}
                for text in json.loads(texts or "[]"):
                    found.setdefault(text["place"], {})[text["mark"]] = text["pages"]
                out.append(json.dumps(with_texts(json.loads(wrapper), found)))
            yield pa.RecordBatch.from_arrays([batch["host"], pa.array(out, pa.string())], ["host", "wrapper"])

    wrappers = layouts.join(texts, "host", "left").select("host", "wrapper", "texts").mapInArrow(fill, "host string, wrapper string")
    again = constant(rare.groupBy(*place, "mark").agg(F.count("*").alias("pages")))
    again = rare.join(again, [*place, "mark"]).groupBy("page").agg(
        F.to_json(F.collect_list(F.struct("place", "mark", "pages"))).alias("rare"))
    return saved(wrappers), saved(again)


def extract_main_text(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """Add ``text``, the main text of each page, to ``pages``.

    Character references are decoded, white space within a block becomes one space, and
    blocks follow each other on lines of their own. A null or empty page has an empty text.
    An input column named ``text`` is replaced.
    """
    names = [c for c in pages.columns if c != "text"]
    host = host_of(F.col(url))
    rows = pages.select(*[F.col(f"`{c}`") for c in names], host.alias("_host"), F.xxhash64(host, F.col(html)).alias("_page"))
    known = rows.select(F.col("_host").alias("host"), F.col(html).alias("html"), F.col("_page").alias("page"))
    wrappers, rare = constant_texts(known, saved(host_layouts(known)))
    wrappers, rare = wrappers.toDF("_host", "_wrapper"), rare.toDF("_page", "_rare")
    joined = rows.join(sent_if_light(wrappers, "_wrapper"), "_host", "left").join(sent_if_light(rare, "_rare"), "_page", "left")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, list] = {}
        for batch in batches:
            out = []
            for page, wrapper, texts in zip(batch[html], batch["_wrapper"].to_pylist(), batch["_rare"].to_pylist(), strict=True):
                if wrapper not in known:
                    known = {wrapper: json.loads(wrapper), **dict(list(known.items())[:63])}
                found = {(x["place"], x["mark"]): x["pages"] for x in json.loads(texts)} if texts else None
                out.append(main_text(PageTree(page.as_py() or ""), known[wrapper], found))
            yield pa.RecordBatch.from_arrays([*[batch[n] for n in names], pa.array(out, pa.string())], [*names, "text"])

    kinds = pages.select(*[F.col(f"`{c}`") for c in names]).schema
    return joined.mapInArrow(extract, type(kinds)([*kinds.fields, *pages.select(F.lit("").alias("text")).schema.fields]))
