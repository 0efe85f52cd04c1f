"""The main text of web pages, without what belongs to the site.

Pages of a site repeat whole elements: menus, notices, link lists.  Every element gets a hash
of all it holds, hashes are counted over the pages of each host, and elements that recur on
many of them are removed together with those whose tag or class names their purpose.  That
holds inside the article too, down to single paragraphs and list items.  The article itself is
never taken for a template, however often its words recur, nor are headings, since the articles
of a site may share the titles of their sections.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.session import work_dir

#: Elements without article text, wherever they stand.
DROPPED = {
    "script", "style", "noscript", "template", "head", "nav", "footer", "aside", "form", "button", "select", "textarea",
    "iframe", "object", "svg", "canvas", "audio", "video", "dialog", "menu",
}
CONTAINERS = DROPPED | {"div", "section", "header", "ul", "ol", "dl", "table", "article", "main", "figure", "details", "body"}
BLOCKS = CONTAINERS | {
    "p", "h1", "h2", "h3", "h4", "h5", "h6", "li", "dt", "dd", "tr", "pre", "blockquote", "address", "figcaption",
    "summary", "hr", "html", "caption", "fieldset", "legend", "option", "title",
}
#: Words of class, id and role that name parts outside the article.
PURPOSE = re.compile(
    r"(?:^|[\s_-])(?:ads?|adverts?|advertisement|banner|sponsored|promo|cookies?|consent|notice|popup|modal|newsletter"
    r"|subscribe|sidebar|menu|nav|navbar|navigation|breadcrumbs?|footer|comments?|disqus|replies|share|sharing|social"
    r"|related|login|search|widget)(?:$|[\s_-])", re.I,
)
ARTICLE = {"article", "main"}
#: An element with this share of the page's text is the page's layout, whatever its class says.
MOST = 0.8
IN_HEAD = {"html", "head", "title", "meta", "link", "base", "script", "style", "noscript", "template"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6", "dt", "summary", "caption", "legend", "figcaption"}
PARTS = "array<struct<hash:bigint,first:int,last:int>>"


def _hash(parts: Iterable[str]) -> int:
    digest = hashlib.blake2b("\0".join(parts).encode("utf-8", "surrogatepass"), digest_size=8).digest()
    return int.from_bytes(digest, "big", signed=True)


class _Element:
    __slots__ = ("tag", "parts", "parent", "named", "hidden", "size", "hash", "dropped", "article", "first", "last")

    def __init__(self, tag: str, parent: _Element | None = None, named: bool = False):
        self.tag, self.parts, self.parent, self.named = tag, [tag], parent, named
        self.hidden = (tag in DROPPED and tag != "form") or (parent is not None and parent.hidden and tag not in ARTICLE)
        self.size, self.hash, self.dropped, self.article = 0, 0, False, False
        self.first, self.last = None, None


class PageParser(HTMLParser):
    """Collects text blocks with the containers around them."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self._blocks: list[tuple[str, str, _Element]] = []
        self._block = ""
        self._elements: list[_Element] = []
        self._open = [_Element("")]
        self._text: list[str] = []

    def _flush(self) -> None:
        text = " ".join("".join(self._text).split())
        self._text.clear()
        if text:
            top = self._open[-1]
            top.parts.append(text)
            top.size += 0 if top.hidden else len(text)
            self._blocks.append((text, self._block, top))
        self._block = ""

    def _close(self) -> None:
        e = self._open.pop()
        e.hash, e.parts = _hash(e.parts), []
        self._open[-1].parts.append(str(e.hash))
        self._open[-1].size += e.size

    def _close_tag(self, tag: str) -> None:
        if any(e.tag == tag for e in self._open):
            while self._open[-1].tag != tag:
                self._close()
            self._close()

    def handle_starttag(self, tag, attrs):
        if tag == "body" or (self._open[-1].tag == "head" and tag not in IN_HEAD):  # the end tag of head may be left out
            self._flush()
            self._close_tag("head")
        if tag in ("br", "td", "th", "img"):
            self._text.append(" ")
        if tag not in BLOCKS:
            return
        self._flush()
        if tag in CONTAINERS:
            names = " ".join(v for k, v in attrs if k in ("class", "id", "role") and v)
            self._open.append(_Element(tag, self._open[-1], bool(PURPOSE.search(names))))
            self._elements.append(self._open[-1])
        else:
            self._open[-1].parts.append(tag)
            self._block = tag

    def handle_endtag(self, tag):
        if tag not in BLOCKS:
            return
        self._flush()
        if tag in CONTAINERS:
            self._close_tag(tag)

    def handle_data(self, data):
        self._text.append(data)

    def finish(self) -> tuple[list[str], list[dict], int | None]:
        self.close()
        self._flush()
        while len(self._open) > 1:
            self._close()
        most = MOST * self._open[0].size
        for e in self._elements:  # the outer ones first
            up = e.parent
            named = e.named and e.size < most and (up.dropped or e.tag not in ARTICLE | {"body"})
            own = named or (e.tag in DROPPED and not (e.tag == "form" and e.size >= most))
            starts = e.tag in ARTICLE and not own
            # an element left open before the article does not swallow it
            e.dropped = own or (up.dropped and not (starts and not up.article))
            e.article = starts or up.article
        articles = [e for e in self._elements if e.tag in ARTICLE and not e.dropped]
        article = around = max(articles, key=lambda e: (e.tag == "article", e.size), default=None)
        kept = set()  # the article and what holds it are no templates
        while around is not None:
            kept.add(around)
            around = around.parent
        blocks = [b for b in self._blocks if not b[2].dropped]
        blocks = [b for b in blocks if b[2].article] or blocks
        parts = []
        for i, (text, tag, e) in enumerate(blocks):
            e.first, e.last = i if e.first is None else e.first, i
            if tag not in HEADINGS:
                parts.append({"hash": _hash([text]), "first": i, "last": i})
        for e in reversed(self._elements):  # the inner ones first
            if e.first is not None:
                up = e.parent
                up.first = e.first if up.first is None else min(e.first, up.first)
                up.last = e.last if up.last is None else max(e.last, up.last)
                if e not in kept:
                    parts.append({"hash": e.hash, "first": e.first, "last": e.last})
        return [b[0] for b in blocks], parts, article and article.hash


def parse_page(html: str | None) -> tuple[list[str], list[dict], int | None]:
    """Text blocks of a page in order, only those of the article if it marks one; the hash of
    each element with its first and last block; and the hash of the article."""
    parser = PageParser()
    parser.feed(html or "")
    return parser.finish()


def _stored(df: DataFrame, name: str) -> DataFrame:
    """The rows as a table in the shared work folder."""
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def extract_main_text(
    pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
    min_pages: int = 5, min_share: float = 0.3,
) -> DataFrame:
    """One row per page: id, url and ``text``, its blocks with an empty line between them.

    An element is a template when at least ``min_pages`` pages and ``min_share`` of all pages
    of the host hold the same; pages with the same article count once.  If a page marks its
    article, only that is returned.  A null or empty page gives an empty text; repeated rows
    stay; other columns are left out.
    """
    host = F.coalesce(F.lower(F.regexp_extract(F.col(url_col), r"^[a-zA-Z]+://([^/?#:]+)", 1)), F.lit(""))
    rows = pages.select(F.col(id_col), F.col(url_col), host.alias("host"), F.col(html_col).alias("html"))

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("hash", pa.int64()), ("first", pa.int32()), ("last", pa.int32())]))
        for b in batches:
            found = [parse_page(h.as_py()) for h in b.column(3)]
            columns = [pa.array([f[i] for f in found], t) for i, t in enumerate((pa.list_(pa.string()), kind, pa.int64()))]
            yield pa.RecordBatch.from_arrays([*b.columns[:3], *columns], [id_col, url_col, "host", "blocks", "parts", "_article"])

    kinds = dict(rows.dtypes)
    parsed = rows.mapInArrow(parse, f"`{id_col}` {kinds[id_col]}, `{url_col}` {kinds[url_col]}, host string, "
                                    f"blocks array<string>, parts {PARTS}, _article long")
    parsed = _stored(parsed.withColumn("_row", F.monotonically_increasing_id()), "pages")  # fixes the row numbers

    story = F.coalesce("_article", "_row").alias("story")
    held = parsed.select("_row", "host", story, F.explode("parts").alias("p")).select("_row", "host", "story", "p.*")
    n_pages = parsed.select("host", story).distinct().groupBy("host").agg(F.count(F.lit(1)).alias("n_pages"))
    counted = held.select("host", "hash", "story").distinct().groupBy("host", "hash").agg(F.count(F.lit(1)).alias("n"))
    templates = counted.where(F.col("n") >= min_pages).join(n_pages, "host").where(
        F.col("n") >= F.col("n_pages") * min_share
    ).select("host", "hash")
    # its size is known once it is stored, so that Spark can spare the texts a shuffle where it is small
    removed = _stored(
        held.join(templates, ["host", "hash"]).groupBy("_row").agg(F.collect_set(F.struct("first", "last")).alias("_removed")),
        "templates",
    )
    kept = F.filter("blocks", lambda b, i: ~F.exists("_removed", lambda r: i.between(r["first"], r["last"])))
    return parsed.join(removed, "_row", "left").select(F.col(id_col), F.col(url_col), F.array_join(
        F.when(F.col("_removed").isNull(), F.col("blocks")).otherwise(kept), "\n\n"
    ).alias("text"))
