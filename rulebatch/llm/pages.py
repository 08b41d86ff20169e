"""Main text of web pages by a style tree of each site.

Pages of one host share their frame: menus, notices, footers. All pages of a host
are merged into one tree, whose nodes are branches: elements that divide a page, with
their styles (tag, class and role) and place. Headings, paragraphs and lists are not
judged one by one but with the branch they stand in, so a subheading that every page
has stays with its article. For each branch two entropies over the host's pages tell
how much it matters:

* content: a text that stands on every page says nothing about any of them;
* presentation: a branch that always has the same children is likely a frame.

The texts of branches of low importance are cut from every page; branches inside them
are judged on their own. Pages with equal texts count once, so an article isn't taken
for a frame because it was copied. What stands in an article or main element is never
cut for its importance. Elements whose name or class says what they are (navigation,
forms, comments and so on) go too, which also serves hosts with few pages. They stay if
they hold the page's main or article element, or if a page has no text besides them.

Few pages say little about a site: the fewer of them hold a branch, the closer its importance
is moved to 1, so it takes at least four equal ones to cut a branch.

Equal pages and equal texts are joined before they are shuffled, and the pages of a host
are dealt over many tasks to be cut, so one with a third of all pages burdens none of them.

Defined results: null or empty pages have an empty text; a page without a host
counts to the host of all such pages; if the tree would cut everything from a page,
only the named elements go.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rulebatch.llm.words import slices

#: How many different pages a host needs before its tree counts for much: the square root of this.
DOUBT = 3
#: Importance, from 0 to 1, below which a branch is cut.
LEAST_IMPORTANCE = 0.2
#: Tasks that share the pages of one host.
PARTS = 16
_CONTENT_WEIGHT = 0.9

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|svg|iframe|title)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>"
    r"|<(/?)([a-z][^\s/>]*)([^>]*)>"
    r"|<[!?][^>]*>",
    re.S | re.I,
)
_STYLE = re.compile(r"\b(?:class|role|id)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
_CLOSES_ITSELF = frozenset("p li dt dd tr td th option".split())
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Elements that are part of the text around them.
_TEXT = _INLINE | _HEADINGS | frozenset("p ul ol li dl dt dd blockquote pre figure figcaption".split())
_NAMED_TAGS = frozenset("nav footer aside form button select textarea dialog head menu".split())
_NAMED_STYLES = frozenset(
    "ad ads adv advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent "
    "cookie cookies disqus footer masthead menu modal nav navbar navigation newsletter notice notification pager "
    "pagination popup promo promotion related respond share sidebar social sponsor sponsored subscribe toolbar "
    "widget comment-list comments-area cookie-banner cookie-notice main-navigation nav-menu related-posts share-buttons "
    "site-footer site-header site-navigation social-links".split()
)


def _named(tag: str, names: list[str], inside: list) -> bool:
    if tag in _NAMED_TAGS or (tag == "header" and not any(e[0] in ("article", "main") for e in inside)):
        return True
    return tag not in ("html", "body", "article", "main") and not _NAMED_STYLES.isdisjoint(names)


def _divides(tag: str, styles: list[str], top: bool) -> bool:
    """Whether an element is a branch; at the ``top`` of a page lists and styled paragraphs are, too."""
    if top:
        return tag not in _INLINE and tag not in _HEADINGS and (tag != "p" or bool(styles))
    return tag not in _TEXT


class Page:
    """Texts of one page, each with the branch that it stands in.

    ``blocks`` are pairs of text and branch, without those of named elements; the branch is None
    inside an article or main element. ``children`` gives the styles of the elements in
    each branch in order. Branches are numbered by their host and path.
    """

    def __init__(self, host: str, source: str | None):
        self.blocks: list[tuple[str, int | None]] = []
        self.children: dict[int, list[str]] = {}
        self._found: list[tuple[str, int | None, frozenset[int]]] = []
        self._articles: list[tuple[str, frozenset[int]]] = []
        self._named: set[int] = set()
        self._frames: set[int] = set()
        self._stack: list[tuple[str, int, str, int]] = []
        self._parts: list[str] = []
        self._opened = 0
        self._host = host
        self._top = {self._number(host)}
        if source:
            self._read(source)
            self._choose()

    @staticmethod
    def _number(path: str) -> int:
        return xxhash.xxh64_intdigest(path) >> 1

    def _branch(self) -> int:
        return self._stack[-1][1] if self._stack else self._number(self._host)

    def _flush(self) -> None:
        text = " ".join(html.unescape("".join(self._parts)).split())
        if text:
            own = any(e[0] in ("article", "main") for e in self._stack)
            self._found.append((text, None if own else self._branch(), self._around()))
        self._parts.clear()

    def _around(self) -> frozenset[int]:
        """The named elements that are open."""
        return frozenset(e[3] for e in self._stack if e[3] in self._named)

    def _choose(self) -> None:
        """Leave out named elements, but none that holds the page's own text."""
        articles = [around for tag, around in self._articles if tag == "main"] or [around for _, around in self._articles]
        least = min(map(len, articles), default=0)
        holders = frozenset().union(*(around for around in articles if len(around) == least))
        found = [(text, branch, around - holders) for text, branch, around in self._found]
        if all(around for *_, around in found):
            found = [x for x in found if self._frames.isdisjoint(x[2])]
            least = min((len(around) for *_, around in found), default=0)
            found = [(text, branch, ()) for text, branch, around in found if len(around) == least]
        self.blocks = [(text, branch) for text, branch, around in found if not around]

    def _open(self, tag: str, attributes: str) -> None:
        if tag in _CLOSES_ITSELF or (tag not in _INLINE and any(e[0] == "p" for e in self._stack)):
            self._close("p" if tag not in _CLOSES_ITSELF else tag)
        names = [w for m in _STYLE.finditer(attributes) for w in (m[1] or m[2] or m[3] or "").lower().split()]
        styles = [w for name in names for w in re.split(r"[^a-z]+", name) if w]
        style = ".".join([tag, *styles])
        path = f"{self._stack[-1][2]}/{style}" if self._stack else f"{self._host} {style}"
        branch = self._branch()
        self.children.setdefault(branch, []).append(style)
        if _divides(tag, styles, branch in self._top):
            branch = self._number(path)
        if tag in ("html", "body"):
            self._top.add(branch)
        self._opened += 1
        if tag in ("article", "main"):
            self._articles.append((tag, self._around()))
        if _named(tag, names, self._stack):
            self._named.add(self._opened)
            if tag != "form" and _named(tag, [], self._stack):
                self._frames.add(self._opened)
        self._stack.append((tag, branch, path, self._opened))

    def _close(self, tag: str) -> None:
        for place in range(len(self._stack) - 1, -1, -1):
            if self._stack[place][0] == tag:
                del self._stack[place:]
                return
            if tag in _CLOSES_ITSELF and self._stack[place][0] in ("ul", "ol", "dl", "table", "article", "section", "div"):
                return

    def _read(self, source: str) -> None:
        at = 0
        for token in _TOKEN.finditer(source):
            self._parts.append(source[at : token.start()])
            at = token.end()
            tag = (token[3] or token[6] or "").lower()
            if not tag:
                continue
            if tag not in _INLINE:
                self._flush()
            elif tag in ("br", "wbr"):
                self._parts.append(" " if tag == "br" else "")
            if token[2] or token[5]:
                self._close(tag)
            elif tag not in _VOID:
                self._open(tag, token[4] or token[7] or "")
        self._parts.append(source[at:])
        self._flush()

    def text(self, cut: set[int]) -> str:
        kept = [text for text, branch in self.blocks if branch not in cut]
        return "\n".join(kept or [text for text, _ in self.blocks])


def _host(url: Column) -> Column:
    host = F.regexp_extract(F.lower(url.cast("string")), r"^[a-z][a-z0-9+.-]*://(?:[^/@?#]*@)?([^/:?#]+)", 1)
    return F.coalesce(host, F.lit(""))


def style_tree(pages: DataFrame, html_col: str = "html", url_col: str = "url") -> DataFrame:
    """Importance of each branch of each host's tree: site, node, pages, importance."""
    mark = pa.struct([("node", pa.int64()), ("kind", pa.int32()), ("feature", pa.int64())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1):
            found = {}
            for host, source in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                page = Page(host, source)
                marks = {(branch, 1, xxhash.xxh64_intdigest(text) >> 1) for text, branch in page.blocks if branch is not None}
                for branch in {m[0] for m in marks}:
                    marks.add((branch, 0, xxhash.xxh64_intdigest(" ".join(page.children.get(branch, []))) >> 1))
                if marks:
                    site = xxhash.xxh64_intdigest(host, 42) >> 1  # the seed of Spark's xxhash64
                    texts = xxhash.xxh64_intdigest("\n".join(text for text, _ in page.blocks)) >> 1
                    found[site, texts] = [dict(zip(("node", "kind", "feature"), m)) for m in sorted(marks)]
            if found:
                sites, texts = zip(*found)
                yield pa.RecordBatch.from_pydict({"site": sites, "texts": texts, "marks": pa.array(found.values(), pa.list_(mark))})

    rows = pages.select(_host(F.col(url_col)).alias("host"), F.col(html_col).cast("string"))
    marks = rows.mapInArrow(read, "site long, texts long, marks array<struct<node: long, kind: int, feature: long>>")
    different = marks.groupBy("site", "texts").agg(F.min("marks").alias("marks"))
    counts = different.select("site", F.inline("marks"))
    n = F.col("n").cast("double")
    by_feature = counts.groupBy("site", "node", "kind", "feature").agg(F.count("*").alias("n"))
    shape, content = F.col("kind") == 0, F.col("kind") == 1
    sums = by_feature.groupBy("site", "node").agg(
        F.sum(F.when(shape, n)).alias("pages"),
        F.sum(F.when(shape, n * F.log(n))).alias("shape"),
        F.avg(F.when(content, F.log(n))).alias("content"),
    )
    most = F.log("pages")
    presentation = (most - F.col("shape") / F.col("pages")) / most
    own = 1 - F.col("content") / most
    importance = _CONTENT_WEIGHT * F.coalesce(own, F.lit(0.0)) + (1 - _CONTENT_WEIGHT) * presentation
    sure = F.pow("pages", F.lit(2)) / (F.pow("pages", F.lit(2)) + DOUBT)
    weighed = F.when(F.col("pages") > 1, 1 - sure * (1 - importance)).otherwise(1.0)
    return sums.select("site", "node", "pages", weighed.alias("importance"))


def extract_main_text(
    pages: DataFrame,
    html_col: str = "html",
    url_col: str = "url",
    least_importance: float = LEAST_IMPORTANCE,
) -> DataFrame:
    """Add ``text``, the main text with one block per line, to each row of ``pages``."""
    pages = pages.drop("text")
    tree = style_tree(pages, html_col, url_col)
    weak = tree.where(F.col("importance") < least_importance)
    cut = weak.groupBy(F.col("site").alias("_site")).agg(F.collect_list("node").alias("_cut"))
    # Each host's list goes to several tasks, among which its pages are dealt.
    cut = cut.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))
    site = F.shiftrightunsigned(F.xxhash64("_host"), 1)
    part = F.pmod(F.xxhash64(F.col(url_col), F.col(html_col)), F.lit(PARTS)).cast("int")
    placed = pages.withColumn("_host", _host(F.col(url_col))).withColumn("_site", site).withColumn("_part", part)
    joined = placed.join(cut, ["_site", "_part"], "left").select(*pages.columns, "_host", "_cut")
    schema = T.StructType([*pages.schema.fields, T.StructField("text", T.StringType())])
    place = pages.columns.index(html_col)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, place):
            rows = zip(*(batch.column(i).to_pylist() for i in (-2, place, -1)))
            texts = [Page(host, source).text(set(nodes or ())) for host, source, nodes in rows]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-2], pa.array(texts, pa.string())], schema.names)

    return joined.mapInArrow(extract, schema)


def page_text_report(spark: SparkSession, root: str) -> DataFrame:
    """Main text of each page."""
    pages = spark.read.parquet(f"{root}/pages.parquet").select("page_id", "url", "html")
    return extract_main_text(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
