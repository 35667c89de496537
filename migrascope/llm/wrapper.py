"""Main text of web pages by wrapper induction.

Pages of one host share a template.  Each page's elements are reduced to a small tree in which siblings of
one kind are one node; the trees of a host are aligned with its commonest tree by simple tree matching.
Nodes that hold the same text on nearly all pages are template, the varying ones are content, unless their
names or tags say that they are menus, adverts, comments or the like.  Where too few pages tell, an article
element decides.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.types import StringType, StructField, StructType

from migrascope.sources.tables import load, scratch_dir

#: A node seen on this many pages with different content is template if it has one text, or at most this share
#: of different texts; else it is content.
TEMPLATE_PAGES = 5
TEMPLATE_SHARE = 0.1

#: Elements without content of their own.
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that belong to a line of text; all others begin a new block.
INLINE = set(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small "
    "span strike strong sub sup time tt u var wbr".split()
)
#: Elements that end an open one of the kinds named.
ENDS = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
    "option": {"option"},
}
#: Elements inside which an implied end does not reach outwards.
BOUNDS = set("html body div article main section aside nav header footer form table ul ol dl blockquote".split())
#: Elements that never hold an article's text.
BOILERPLATE_TAGS = set(
    "head script style noscript template iframe nav footer aside form button select textarea svg menu dialog object".split()
)
#: Words in class, id and role that mark an element as no part of the article.
BOILERPLATE_NAMES = set(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies copyright "
    "disqus footer form gdpr login menu modal nav navbar navigation newsletter notice notices pagination popup "
    "promo promoted promotion related replies reply search share sharing sidebar signup social sponsor sponsored "
    "subscribe toolbar widget".split()
)
#: Text elements: their ids are anchors named after what they say, not after what they are.
ANCHORED = set("h1 h2 h3 h4 h5 h6 p li dt dd blockquote figure table".split())
#: Marks of page headers; inside the article they hold its title.
HEADER_NAMES = {"header", "masthead"}


class _Page(HTMLParser):
    """Nodes (parent, tag, names) of a page's reduced tree and its blocks (node, text), in page order."""

    def __init__(self, html: str) -> None:
        super().__init__(convert_charrefs=True)
        self.nodes: list[tuple[int, str, str]] = [(-1, "", "")]
        self.places: dict[tuple[int, str, str], int] = {}
        self.open: list[tuple[str, int]] = [("", 0)]
        self.blocks: list[tuple[int, str]] = []
        self.line: list[str] = []
        self.feed(html)
        self.close()
        self.flush()

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip a section; one of an unknown kind ends at the next ``>``, as in browsers."""
        try:
            return super().parse_marked_section(i, report)
        except AssertionError:
            return self.parse_bogus_comment(i, 0)

    def flush(self) -> None:
        text = " ".join("".join(self.line).split())
        self.line = []
        if text:
            node = next(n for tag, n in reversed(self.open) if tag not in INLINE)
            self.blocks.append((node, text))

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in VOID:
            self.line.append(" ")
            return
        if tag not in INLINE:
            self.flush()
            self.end_implied(ENDS.get(tag, set()) | {"p"})
        node = self.open[-1][1]
        if tag not in INLINE:
            telling = ("class", "role") if tag in ANCHORED else ("class", "id", "role")
            found = {w for k, v in attrs if k in telling for w in re.findall("[a-z]+", (v or "").lower())}
            key = (node, tag, " ".join(sorted(found)))
            node = self.places.setdefault(key, len(self.nodes))
            if node == len(self.nodes):
                self.nodes.append(key)
        self.open.append((tag, node))

    def end_implied(self, kinds: set[str]) -> None:
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at][0] in kinds:
                del self.open[at:]
                return
            if self.open[at][0] in BOUNDS:
                return

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.flush()
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at][0] == tag:
                del self.open[at:]
                return
            if tag in INLINE and self.open[at][0] not in INLINE:
                return

    def handle_data(self, data: str) -> None:
        self.line.append(data)


def main_text(page: _Page, template: set[int], varying: set[int]) -> str:
    """Text of the blocks outside ``template`` and boilerplate elements.

    If the page has an article, blocks outside it count only if their nodes are known to be ``varying``.
    """
    dropped, inside = [False] * len(page.nodes), [False] * len(page.nodes)
    for i, (parent, tag, names) in enumerate(page.nodes[1:], 1):
        words = set(names.split())
        inside[i] = inside[parent] or tag in ("article", "main") or "main" in words
        header = not inside[i] and (tag == "header" or words & HEADER_NAMES)
        dropped[i] = dropped[parent] or tag in BOILERPLATE_TAGS or bool(words & BOILERPLATE_NAMES or header)
    article = any(inside[n] and not dropped[n] for n, _ in page.blocks)
    good = lambda n: not dropped[n] and n not in template and (inside[n] or not article or n in varying)
    return " ".join(text for n, text in page.blocks if good(n))


def match_trees(a: list, b: list) -> dict[int, int]:
    """Simple tree matching: the pairs of nodes of ``a`` and ``b`` in the largest order-preserving alignment.

    Trees are lists of [parent, tag, names] with parents first.  Nodes match if their tags and all nodes above
    them do; equal names count as a second match.
    """
    below: tuple[list, list] = ([[] for _ in a], [[] for _ in b])
    for tree, children in zip((a, b), below):
        for i, node in enumerate(tree[1:], 1):
            children[node[0]].append(i)
    # Every pair has one pair of parents, so the pairs are listed from the roots down and weighed from the leaves up.
    pairs = [(0, 0)]
    for i, j in pairs:
        pairs += [(x, y) for x in below[0][i] for y in below[1][j] if a[x][1] == b[y][1]]
    weight: dict[tuple[int, int], int] = {}
    chosen: dict[tuple[int, int], list[tuple[int, int]]] = {}
    for i, j in reversed(pairs):
        rows, columns = below[0][i], below[1][j]
        best = [[0] * (len(columns) + 1) for _ in range(len(rows) + 1)]
        for r, x in enumerate(rows, 1):
            for c, y in enumerate(columns, 1):
                best[r][c] = max(best[r - 1][c], best[r][c - 1], best[r - 1][c - 1] + weight.get((x, y), 0))
        chosen[i, j], r, c = [], len(rows), len(columns)
        while r and c:
            if best[r][c] == best[r - 1][c]:
                r -= 1
            elif best[r][c] == best[r][c - 1]:
                c -= 1
            else:
                r, c = r - 1, c - 1
                chosen[i, j].append((rows[r], columns[c]))
        weight[i, j] = 1 + (a[i][2] == b[j][2]) + best[-1][-1]

    matched, todo = {}, [(0, 0)]
    while todo:
        pair = todo.pop()
        matched[pair[0]] = pair[1]
        todo += chosen[pair]
    return matched


def _shapes(pages: DataFrame) -> DataFrame:
    """(host, page, shape, content, texts) of rows (host, page, html).

    That is the reduced tree, a hash of what the page says as far as it can tell alone, and one of each node's text.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shapes, contents, texts = [], [], []
            for html in batch.column(2):
                page = _Page(html.as_py() or "")
                held: dict[int, str] = {}
                for node, text in page.blocks:
                    held[node] = held.get(node, "") + "\n" + text
                shapes.append(json.dumps(page.nodes))
                contents.append(main_text(page, set(), set()))
                texts.append(list(held.items()))
            kind = pa.map_(pa.int32(), pa.string())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(shapes), pa.array(contents, pa.string()), pa.array(texts, kind)],
                ["host", "page", "shape", "content", "texts"],
            )

    parsed = pages.mapInArrow(run, "host string, page long, shape string, content string, texts map<int,string>")
    hashed = F.transform_values("texts", lambda _, text: F.xxhash64(text))
    return parsed.withColumns({"content": F.xxhash64("content"), "texts": hashed})


def _aligned(shapes: DataFrame) -> DataFrame:
    """(host, shape, slots): for each node of a shape, its place in the host's commonest shape."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = zip(batch.column(1).to_pylist(), batch.column(2).to_pylist())
            slots = [list(match_trees(json.loads(own), json.loads(common)).items()) for own, common in pairs]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(slots, pa.map_(pa.int32(), pa.int32()))], ["host", "shape", "slots"]
            )

    return shapes.select("host", "shape", "common").mapInArrow(run, "host string, shape string, slots map<int,int>")


def template_nodes(pages: DataFrame, root: str) -> DataFrame:
    """(host, page, template, varying): the nodes of each different page (host, page, html) that its host tells about.

    Pages with the same content count once, so an article copied to many pages does not become template.
    """
    spark = pages.sparkSession
    _shapes(pages).dropDuplicates(["host", "page"]).write.parquet(f"{root}/shapes")
    parsed = spark.read.parquet(f"{root}/shapes")
    counts = parsed.groupBy("host", "shape").count()
    common = counts.groupBy("host").agg(F.max_by("shape", F.struct("count", "shape")).alias("common"))
    _aligned(counts.join(common, "host")).write.parquet(f"{root}/slots")
    placed = (
        parsed.join(spark.read.parquet(f"{root}/slots"), ["host", "shape"])
        .select("host", "page", "content", "slots", F.explode("texts").alias("node", "text"))
        .select("host", "page", "content", "node", "text", F.col("slots")[F.col("node")].alias("slot"))
        .where("slot is not null")
    )
    seen = placed.groupBy("host", "slot").agg(
        F.approx_count_distinct("content").alias("pages"), F.approx_count_distinct("text").alias("texts")
    )
    constant = (F.col("texts") == 1) | (F.col("texts") <= TEMPLATE_SHARE * F.col("pages"))
    told = seen.where(F.col("pages") >= TEMPLATE_PAGES).select("host", "slot", constant.alias("constant"))
    return placed.join(told, ["host", "slot"]).groupBy("host", "page").agg(
        F.collect_set(F.when(F.col("constant"), F.col("node"))).alias("template"),
        F.collect_set(F.when(~F.col("constant"), F.col("node"))).alias("varying"),
    )


def extract_text(pages: DataFrame, url: str = "url", html: str = "html", output: str = "text") -> DataFrame:
    """``pages`` with their main text in a last column ``output``; a column already so named is replaced.

    Whole pages are read.  Character references are decoded, white space inside a block becomes one space and
    blocks are joined by one space.  Null and empty pages, and pages that hold only template, give the empty
    string; pages without an address form one host; of copies on one host the first counts for the template.
    """
    spark = pages.sparkSession
    kept = [c for c in pages.columns if c != output or c == html]
    host: Column = F.lower(F.coalesce(F.regexp_extract(url, r"^\w+://([^/?#]*)", 1), F.lit("")))
    keyed = pages.select(*(F.col(f"`{c}`") for c in kept), host.alias("__host"), F.xxhash64(html).alias("__page"))
    found = template_nodes(
        keyed.select(F.col("__host").alias("host"), F.col("__page").alias("page"), F.col(html).alias("html")),
        scratch_dir(spark, "extract_text"),
    )
    joined = keyed.join(found.withColumnsRenamed({c: f"__{c}" for c in found.columns}), ["__host", "__page"], "left")
    joined = joined.select(*(F.col(f"`{c}`") for c in kept), "__template", "__varying")
    fields = [f for f in joined.schema.fields[:-2] if f.name != output]
    names = [f.name for f in fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(batch.column(kept.index(html)), batch.column(len(kept)), batch.column(len(kept) + 1))
            texts = [main_text(_Page(h.as_py() or ""), set(t.as_py() or ()), set(v.as_py() or ())) for h, t, v in rows]
            columns = [batch.column(kept.index(n)) for n in names]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(texts, pa.string())], [*names, output])

    return joined.mapInArrow(run, StructType([*fields, StructField(output, StringType())]))


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """Main text of every web page, with its length in code points."""
    texts = extract_text(load(spark, tables, "pages").select("page_id", "url", "html"))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
