"""Main text of web pages: the article without the parts that a site repeats or marks as something else."""

from __future__ import annotations

import html
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skiffle.llm.frames import stored
from skiffle.llm.passages import repeated_passages
from skiffle.sources.tables import read_table

#: Shortest run of words that counts as a site's boilerplate when several of its pages have it.
BOILERPLATE_WORDS = 5
#: Pages of a site that have a block before it counts as boilerplate; an article may have a print view and a mobile view too.
BOILERPLATE_PAGES = 4
#: Pages of a site, and the share of all its pages, whose marked articles have a block before it may be boilerplate there.
ARTICLE_PAGES = 10
ARTICLE_SHARE = 0.75

#: Elements whose content is markup or code, not text.
RAW = frozenset("script style noscript template iframe svg object canvas textarea title annotation annotation-xml".split())
#: Elements that hold no article text.
ASIDE = frozenset("nav aside footer form button select dialog menu head".split())
#: Elements without content.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements inside a line of text; all others begin a new block.
INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup "
    "time tt u var wbr math semantics mi mn mo ms mtext mspace mrow mfrac msqrt mroot mstyle msub msup msubsup munder mover munderover "
    "mtable mtr mtd annotation annotation-xml".split()
)
#: Elements that hold the text itself; their ids are link targets named after what they say.
CONTENT = frozenset("h1 h2 h3 h4 h5 h6 p li dt dd pre blockquote figure figcaption table caption tr td th".split())
#: Words in a class, id or role that mark menus, notices, adverts, comments and the like.
ASIDE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion sidebar menu nav navbar navigation breadcrumb "
    "breadcrumbs cookie cookies consent gdpr notice banner newsletter subscribe subscription comment comments discussion disqus replies "
    "respond footer related recommended share sharing social popup modal overlay login signup search pagination pager toolbar widget "
    "complementary contentinfo hidden".split()
)
#: Words that may stand beside those in a name, as in site-footer or ad-slot-2; any other word gives the name another meaning.
PLAIN_NAMES = frozenset(
    "area bar block body bottom box button buttons col column container content desktop form global head header holder icons inner item "
    "items left link links list main message mobile outer page panel post posts primary right row secondary section site slot text top "
    "unit window wrap wrapper".split()
)
#: Names that mark the part with the article where a page has no article element.
MAIN_NAMES = frozenset({"main", "article", "content", "post", "entry", "story"})

# Attributes are read as browsers do: a quote counts only where a value begins, and a tag that never ends takes the rest.
_VALUE = r"""(?:"[^"]*"|'[^']*'|[^\s>]*+)"""
_TAG = re.compile(
    rf"""<!--.*?(?:-->|\Z)|<[!?][^>]*>?|<(/?)([A-Za-z][^\s/>]*+)((?:[\s/]++|[^\s/>][^\s/>=]*+(?:\s*+=\s*+{_VALUE})?+)*+)(?:>|\Z)""", re.DOTALL
)
_ATTRIBUTE = re.compile(r"""(?:^|\s)(class|id|role|hidden|aria-hidden|style)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s>]+))?""", re.IGNORECASE)
_NAME = re.compile(r"[a-z]+")


def _marks(element: str, attributes: str) -> tuple[set[str], bool]:
    """Telling words of an element's class, id and role, and whether it is hidden.

    A name tells something if all its words do, or are plain ones: sidebar-left
    is a sidebar, but related-work and share-prices are no links to share.
    """
    names: set[str] = set()
    hidden = False
    for key, value in _ATTRIBUTE.findall(attributes):
        key, value = key.lower(), value.strip("\"'").lower()
        if key in ("class", "id", "role"):
            if key != "id" or element not in CONTENT:
                for name in value.split():
                    words = set(_NAME.findall(name))
                    names |= words if words <= ASIDE_NAMES | PLAIN_NAMES else words & MAIN_NAMES
        elif key == "style":
            hidden |= "display:none" in value.replace(" ", "")
        else:
            hidden |= value != "false"
    return names, hidden


@dataclass
class _Page:
    """The blocks of a page, by the part in which they stand: article, main part, or elsewhere."""

    blocks: list[tuple[int, str]] = field(default_factory=list)
    pieces: list[str] = field(default_factory=list)

    def close(self, part: int) -> None:
        text = " ".join(html.unescape("".join(self.pieces)).split())
        if text:
            self.blocks.append((part, text))
        self.pieces.clear()


OUTSIDE, MAIN, ARTICLE, LEFT_OUT = range(4)


def _part_of(name: str, names: set[str], hidden: bool, part: int) -> int:
    """The part that an element's content belongs to, given that of its surroundings."""
    if name == "article" and not names & {"comment", "comments"}:
        return max(part, ARTICLE) if part != LEFT_OUT else part
    if part == LEFT_OUT or hidden or name in ASIDE or names & ASIDE_NAMES:
        return LEFT_OUT
    if name == "header" and part == OUTSIDE:
        return LEFT_OUT
    if name == "main" or (names & MAIN_NAMES and name in ("div", "section", "td")):
        return max(part, MAIN)
    return part


def page_blocks(source: str | None) -> list[tuple[int, str]]:
    """``part, text`` of every block of a page, white space reduced to single spaces and references decoded."""
    source = source or ""
    page, opened, part, at = _Page(), [], OUTSIDE, 0
    while match := _TAG.search(source, at):
        page.pieces.append(source[at : match.start()])
        at = match.end()
        if not match[2]:
            continue
        name = match[2].lower()
        if name not in INLINE:
            page.close(part)
        elif name == "br":
            page.pieces.append(" ")
        if match[1]:
            if any(x == name for x, _ in opened):
                while opened:
                    closed, before = opened.pop()
                    if before != part:
                        page.close(part)
                    part = before
                    if closed == name:
                        break
        elif name in RAW:
            end = re.compile(rf"</{name}\s*>", re.IGNORECASE).search(source, at)
            at = end.end() if end else len(source)
        elif name not in VOID:
            names, hidden = _marks(name, match[3]) if match[3] else (set(), False)
            inner = _part_of(name, names, hidden, part)
            if inner != part:
                page.close(part)
            if inner != part or name not in ("p", "li", "b", "i"):  # these are often left open and change nothing
                opened.append((name, part))
            part = inner
    page.pieces.append(source[at:])
    page.close(part)
    return page.blocks


def _parse(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per page its text if a part of it is marked as the article or main part, and all blocks outside that part."""
    for batch in batches:
        for start in range(0, batch.num_rows, 500):
            some = batch.slice(start, 500)
            texts, others, left_out = [], [], []
            for source in some.column("html"):
                blocks = page_blocks(source.as_py())
                best = max((x for x, _ in blocks if x != LEFT_OUT), default=OUTSIDE)
                texts.append(None if best == OUTSIDE else "\n".join(text for part, text in blocks if part == best))
                outside = [x for x in blocks if x[0] != best or best == OUTSIDE]
                others.append([text for _, text in outside])
                left_out.append([part == LEFT_OUT for part, _ in outside])
            kept = [some.column(x) for x in ("key", "page_id", "url")]
            kinds = [pa.string(), pa.list_(pa.string()), pa.list_(pa.bool_())]
            arrays = [pa.array(x, kind) for x, kind in zip((texts, others, left_out), kinds, strict=True)]
            yield pa.RecordBatch.from_arrays(kept + arrays, ["key", "page_id", "url", "text", "blocks", "left_out"])


def _host(url: F.Column) -> F.Column:
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)", 1))


def _common_lines(articles: DataFrame) -> DataFrame:
    """``host, common``: hashes of the lines that most articles of a host have; equal articles count once."""
    texts = articles.select("host", "text", F.xxhash64("text").alias("number"))
    pages = texts.groupBy("host").agg(F.count_distinct("number").alias("pages")).where(F.col("pages") >= ARTICLE_PAGES)
    lines = texts.select("host", "number", F.explode(F.transform(F.split("text", "\n"), lambda x: F.xxhash64(x))).alias("hash"))
    lines = lines.groupBy("host", "hash").agg(F.count_distinct("number").alias("n")).where(F.col("n") >= ARTICLE_PAGES)
    common = lines.join(pages, "host").where(F.col("n") >= ARTICLE_SHARE * F.col("pages"))
    return stored(common.groupBy("host").agg(F.collect_set("hash").alias("common")), "common-lines")


def _without_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts without the common lines that lie in a repeated run of words; one that has no others stays whole."""
    for batch in batches:
        texts = []
        for text, stream, runs in zip(*(batch.column(x).to_pylist() for x in ("text", "stream", "passages")), strict=True):
            kept, at, runs = [], 0, sorted((run["start"], run["end"]) for run in runs or [])
            for line, words in zip(text.split("\n"), stream, strict=True):
                end = at + words.count(" ") + 1
                while runs and runs[0][1] < end:
                    runs.pop(0)
                if not runs or runs[0][0] > at:
                    kept.append(line)
                at = end
            texts.append("\n".join(kept) or text)
        yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"])


def _without_boilerplate(articles: DataFrame) -> DataFrame:
    """``page_id, url, text`` of marked articles without what the host puts into most of them, such as a row of links to share them.

    Only lines that most of a host's articles have are searched for repeated runs;
    one word of its own stands for each other line.  A short line such as a
    common heading stays, unless those beside it repeat too.
    """
    common = _common_lines(articles)
    plain = articles.join(common, "host", "left_anti").select("page_id", "url", "text")
    if common.isEmpty():
        return plain
    own = lambda x, at: F.when(F.array_contains("common", F.xxhash64(x)), x).otherwise(F.concat_ws(":", F.lit("line"), "key", at))
    searched = articles.join(common, "host").withColumn("stream", F.transform(F.split("text", "\n"), own))
    streams = searched.select("key", "host", F.array_join("stream", " ").alias("words")).dropDuplicates(["key"])
    runs = repeated_passages(streams, BOILERPLATE_WORDS, id_col="key", text_col="words", group_col="host")
    found = searched.join(runs.select(F.col("doc_id").alias("key"), "passages"), "key", "left").select("page_id", "url", "text", "stream", "passages")
    return plain.unionByName(found.mapInArrow(_without_runs, "page_id long, url string, text string"))


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``page_id, url, text`` for every row of ``pages``: the article's blocks in page order, one on each line.

    The token streams of each host's pages, their marked articles left out,
    are searched for long runs of words that several pages repeat.  These are
    the host's boilerplate, if their blocks stand on ``BOILERPLATE_PAGES`` pages
    or more; an article that has a print view too keeps its text on both pages.
    Where a page marks its article or main part, the text is that part without
    the runs that stand in at least ``ARTICLE_SHARE`` of the host's articles.
    Elsewhere it is the blocks that are not boilerplate.  Menus, headers, footers, sidebars, notices, adverts, forms,
    comments, scripts and hidden parts are left out wherever they are marked.

    Null and empty pages have an empty text.  Pages of one host that are equal
    are no evidence of boilerplate.  Repeated rows are kept, pages without a
    URL form one host, and other columns are ignored.
    """
    named = pages.select(
        F.col(id_col).cast("long").alias("page_id"), F.col(url_col).cast("string").alias("url"), F.col(html_col).cast("string").alias("html")
    ).withColumn("key", F.xxhash64("page_id", "url", "html"))
    schema = "key long, page_id long, url string, text string, blocks array<string>, left_out array<boolean>"
    parsed = stored(named.mapInArrow(_parse, schema), "page-blocks")
    # one page speaks for all that are equal on a host; its key is the lowest
    searched = parsed.where("size(blocks) > 0").withColumn("host", _host(F.col("url"))).withColumn("stream", F.array_join("blocks", " "))
    searched = searched.withColumn("number", F.xxhash64("stream"))
    streams = searched.groupBy("host", "number").agg(F.min("key").alias("key"), F.min("stream").alias("stream"))
    runs = repeated_passages(streams, BOILERPLATE_WORDS, id_col="key", text_col="stream", group_col="host")
    owners = streams.join(runs.select(F.col("doc_id").alias("key"), "passages"), "key").select("host", "number", "passages")
    unsettled = searched.where("text is null").select("key", "blocks", "left_out", "host", "number")
    ends = F.transform("blocks", lambda x, at: F.aggregate(F.slice("blocks", F.lit(1), at + 1), F.lit(0), lambda n, b: n + F.size(F.split(b, " "))))
    # blocks that are left out anyway count for the places of the others, as the stream holds them too
    placed = F.transform(
        F.arrays_zip("blocks", "left_out", ends.alias("ends")),
        lambda x: F.struct(
            x["blocks"].alias("text"), x["left_out"].alias("left_out"), (x["ends"] - F.size(F.split(x["blocks"], " "))).alias("start"), x["ends"].alias("end")
        ),
    )
    covered = lambda x: F.exists("passages", lambda run: (run["start"] <= x["start"]) & (run["end"] >= x["end"]))
    judged = F.transform(
        F.filter(placed, lambda x: ~x["left_out"]),
        lambda x: F.struct(x["text"].alias("text"), F.xxhash64(x["text"]).alias("hash"), F.coalesce(covered(x), F.lit(False)).alias("repeated")),
    )
    judged = stored(unsettled.join(owners, ["host", "number"], "left").select("key", "host", judged.alias("blocks")), "judged-blocks")
    repeated = judged.select("key", "host", F.explode(F.filter("blocks", lambda x: x["repeated"])).alias("block")).select("key", "host", "block.hash")
    common = searched.select("host", "number", F.explode(F.transform("blocks", lambda x: F.xxhash64(x))).alias("hash"))
    common = common.groupBy("host", "hash").agg(F.count_distinct("number").alias("pages")).where(F.col("pages") >= BOILERPLATE_PAGES)
    boilerplate = repeated.distinct().join(common, ["host", "hash"]).groupBy("key").agg(F.collect_set("hash").alias("boilerplate"))
    left = F.filter("blocks", lambda x: ~F.coalesce(x["repeated"] & F.array_contains("boilerplate", x["hash"]), F.lit(False)))
    rest = judged.join(boilerplate, "key", "left").select("key", F.array_join(F.transform(left, lambda x: x["text"]), "\n").alias("unique_text"))
    articles = parsed.where("text is not null").select("key", "page_id", "url", "text", _host(F.col("url")).alias("host"))
    settled = _without_boilerplate(articles)
    found = parsed.where("text is null").select("key", "page_id", "url").join(rest.dropDuplicates(["key"]), "key", "left")
    return settled.unionByName(found.select("page_id", "url", F.coalesce("unique_text", F.lit("")).alias("text")))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of the stored pages and its length in characters."""
    return extract_main_text(read_table(spark, tables_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))
