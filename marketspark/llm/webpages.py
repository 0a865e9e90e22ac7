"""The main text of web pages, with boilerplate found by suffix arrays over each host.

A page becomes a stream of text blocks, in its article (or main) element or outside of it.
Menus, headers, footers, sidebars, forms and scripts go with their elements. Everything else
is judged by its host: the word streams of its pages are taken apart into suffixes, and
suffixes that begin with the same ``min_words`` words are brought together. Where such an
interval holds enough pages of different content, the run is boilerplate and is cut out; the
other runs stay.

Outside the articles three contents are enough, or all of a host that has fewer. Articles quote
each other, so a run inside them must stand in three quarters of the host's contents, and in
three at least. Only blocks in which a sentence that common begins are searched there.

Names of elements are a hint where repetition tells nothing: blocks outside the article that are
named as an advert, notice or comment go, and inside it only those that are named exactly as
comments, adverts, menus or sidebars.

Pages are told apart by their content, not by their id: by the text of their article, or else
by the block that marks them most, the one with most words for each time it occurs on the
host. So copies and print versions of a page count once, and do not cut each other's text.

Equal blocks of a host are counted once, so a notice on a million pages is one entry, and
suffixes are spread by their words, so no host has to fit into one task.

Character references are decoded, white space inside a block becomes one space, and blocks
are joined by an empty line.

Defined results: null and empty pages have the empty text; unclosed elements end with their
parent, and a tag, comment or script that never ends takes the rest of the page, as in a
browser; repeated rows get one result each; a page without a valid url belongs to the host ''.
Reading a page takes time in proportion to its length, whatever its markup.
"""

from __future__ import annotations

import html
import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketspark.sources.store import job_dir

MIN_WORDS = 8
#: Contents of a host that must share a run before it counts as boilerplate.
MIN_PAGES = 3
#: Sketches of up to 2 ** 4 values count exactly, which is more than MIN_PAGES.
_SKETCH = 4
#: Share of a host's contents that must have a run inside an article, counted exactly up to 2 ** 12 contents and within 2% beyond.
ARTICLE_SHARE = 0.75
ARTICLE_SKETCH = 12

# What follows the name in a tag; quotes count only after an equals sign.
_REST = r"""(?:[^>=]|=\s*+(?:"[^"]*+(?:"|\Z)|'[^']*+(?:'|\Z)|))*+"""
_TOKEN = re.compile(rf"""<!--.*?(?:-->|\Z)
    | <(?P<raw>script|style|noscript|template|iframe|textarea|svg|title|select|button|object)(?=[\s/>]){_REST}(?:>|\Z).*?(?:</(?P=raw)(?=[\s/>])[^>]*+(?:>|\Z)|\Z)
    | <(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<rest>{_REST})(?:>|\Z)
    | <[!?/][^>]*+(?:>|\Z)""", re.VERBOSE | re.IGNORECASE | re.DOTALL)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?=[\s=/]|$)|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.IGNORECASE)
# Elements that are never part of the main text.
_CHROME = set("nav header footer aside form head dialog menu".split())
# Class names, ids and roles of the same kinds of element, as whole words.
_CHROME_NAMES = set("""ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent gdpr
    notice notices nav navbar navigation menu breadcrumb breadcrumbs sidebar aside header masthead footer comment comments disqus respond replies
    share sharing social related recommended newsletter subscribe subscription signup login popup modal overlay search contentinfo complementary""".split())
# Inside an article only these whole names count: comments differ on every page, so repetition can't tell them.
_ARTICLE_NAMES = set("""ad ads advert advertisement comment comments comment-list comments-area disqus_thread respond replies
    nav navbar navigation sidebar complementary""".split())
_ARTICLE = {"article", "main"}
_PAGE = {"html", "body", *_ARTICLE}
_VOID = set("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = set("""a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong
    sub sup time tt u var wbr""".split())
#: An opening tag that ends open elements of these names.
_CLOSES = {"li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}


def page_blocks(page: str | None) -> tuple[list[str], list[tuple[str, bool]]]:
    """Text blocks in the page's article, and those elsewhere with whether their element is named as boilerplate."""
    # With whether the article stands inside an element named as boilerplate.
    article_blocks: list[tuple[str, bool]] = []
    others: list[tuple[str, bool]] = []
    # Open elements: tag, whether its text goes, whether it is hidden, whether it is named as boilerplate, whether it is in the article,
    # whether that article is inside a named element.
    open_: list[tuple[str, bool, bool, bool, bool, bool]] = [("", False, False, False, False, False)]
    tags: Counter[str] = Counter()
    text: list[str] = []

    def flush() -> None:
        if text:
            joined = " ".join(html.unescape("".join(text)).split())
            text.clear()
            _, _, hidden, named, article, wrapped = open_[-1]
            if joined and not article:
                others.append((joined, hidden or named))
            elif joined and not hidden and not named:
                article_blocks.append((joined, wrapped))

    at, page = 0, page or ""
    for token in _TOKEN.finditer(page):
        if token.start() > at and not open_[-1][1]:
            text.append(page[at:token.start()])
        at = token.end()
        tag = (token["tag"] or "").lower()
        if not tag:
            continue
        if tag not in _INLINE:
            flush()
        elif tag == "br":
            text.append(" ")
        if tag in _VOID:
            continue
        if token["end"]:
            while tags[tag]:
                closed = open_[-1]
                if closed[0] == tag and closed[1:] != open_[-2][1:]:
                    flush()
                tags[open_.pop()[0]] -= 1
                if closed[0] == tag:
                    break
            continue
        closes = _CLOSES.get(tag, set() if tag in _INLINE else {"p"})
        while open_[-1][0] in closes:
            tags[open_.pop()[0]] -= 1
        _, gone, hidden, named, article, wrapped = open_[-1]
        rest = token["rest"]
        if tag in _ARTICLE and not article:
            # The names around an article, such as "content-sidebar-wrap", tell of the page's layout.
            article, named, wrapped = True, False, named and tag != "main"
        elif rest and tag not in _PAGE:
            hidden, named = hidden or _HIDDEN.search(rest) is not None, named or _named(rest, article)
        now = (gone or tag in _CHROME, hidden, named, article, wrapped)
        if now != open_[-1][1:]:
            flush()
        if not rest.endswith("/"):
            open_.append((tag, *now))
            tags[tag] += 1
    if at < len(page) and not open_[-1][1]:
        text.append(page[at:])
    flush()
    # Beside an article of the page, those inside named elements are comments or teasers.
    beside = all(wrapped for _, wrapped in article_blocks)
    return [block for block, wrapped in article_blocks if beside or not wrapped], others


def _named(rest: str, article: bool) -> bool:
    names = " ".join(map("".join, _NAMES.findall(rest))).lower()
    return not (_ARTICLE_NAMES.isdisjoint(names.split()) if article else _CHROME_NAMES.isdisjoint(re.split(r"[^a-z]+", names)))


def main_text(pages: DataFrame, *, page_id: str = "page_id", url: str = "url", page: str = "html", min_words: int = MIN_WORDS,
              out_dir: str | None = None) -> DataFrame:
    """page_id, url and the main text of every page.

    The blocks outside the articles and their unique runs are written below ``out_dir`` or the checkpoint folder first.
    """
    spark, path = pages.sparkSession, job_dir(pages.sparkSession, "page-texts", out_dir)
    source = pages.select(F.col(page_id).alias("page_id"), F.col(url).alias("url"), F.col(page).alias("html"))
    host = F.coalesce(F.regexp_extract("url", r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1), F.lit(""))
    blocks_of = F.arrow_udf(_blocks, "struct<article:array<string>, others:array<struct<block:string, named:boolean>>>")
    source.select("page_id", "url", F.xxhash64("page_id", "url", "html").alias("page"), host.alias("host"), blocks_of("html").alias("b")).select(
        "page_id", "url", "page", "host", F.when(F.size("b.article") > 0, F.xxhash64("b.article")).alias("article"),
        F.col("b.article").alias("inside"), F.col("b.others").alias("outside"),
        F.transform("b.article", lambda block: _sentence_heads(block, min_words)).alias("heads")).write.option("compression", "zstd").parquet(f"{path}/blocks")
    parsed = spark.read.parquet(f"{path}/blocks")

    blocks = parsed.select("page", "host", "article", F.posexplode("outside").alias("place", "b")).select("page", "host", "article", "place", "b.*")
    (blocks.join(unique_runs(with_content(blocks), min_words), ["host", "block"]).where("not named").select("page", "place", "kept").distinct()
     .groupBy("page").agg(F.sort_array(F.collect_list(F.struct("place", "kept"))).alias("runs"))
     .select("page", F.array_join("runs.kept", "\n\n").alias("rest")).write.parquet(f"{path}/unique-runs"))
    common_heads(parsed).write.parquet(f"{path}/common-heads")
    common_places(parsed, spark.read.schema("site long, head long").parquet(f"{path}/common-heads")).write.parquet(f"{path}/common-places")
    article_cuts(parsed, spark.read.schema("page long, place int").parquet(f"{path}/common-places"), min_words).write.parquet(f"{path}/article-cuts")
    rest = spark.read.schema("page long, rest string").parquet(f"{path}/unique-runs")
    cuts = spark.read.schema("page long, cuts map<int,string>").parquet(f"{path}/article-cuts")
    inside = F.filter(F.transform("inside", lambda block, i: F.coalesce(F.try_element_at("cuts", i), block)), lambda block: block != "")
    text = F.concat_ws("\n\n", F.nullif(F.array_join(inside, "\n\n"), F.lit("")), "rest")
    return parsed.join(rest, "page", "left").join(cuts, "page", "left").select("page_id", "url", text.alias("text"))


def _blocks(pages: pa.Array) -> pa.Array:
    others = pa.list_(pa.struct([("block", pa.string()), ("named", pa.bool_())]))
    return pa.array([page_blocks(page.as_py()) for page in pages], pa.struct([("article", pa.list_(pa.string())), ("others", others)]))


def _sentence_heads(block: Column, words: int) -> Column:
    """A number for the first ``words`` words of each sentence that has so many before the block ends."""
    head = F.lit(rf"(?:^|(?<=[.!?] ))(?=((?:\S+ ){{{words - 1}}}\S+))")
    return F.transform(F.regexp_extract_all(block, head, F.lit(1)), lambda found: F.xxhash64(found))


def hosts_needed(parsed: DataFrame) -> DataFrame:
    """(host, needed): how many different articles of a host must have a run before it counts as boilerplate."""
    articles = parsed.where(F.col("article").isNotNull()).select("host", "article").distinct()
    return articles.groupBy("host").agg(F.greatest(F.lit(MIN_PAGES), F.ceil(F.count("*") * ARTICLE_SHARE)).alias("needed"))


def common_heads(parsed: DataFrame) -> DataFrame:
    """(site, head): the sentence beginnings that most articles of a host have.

    Only numbers are moved, one for each sentence; each different article counts once.
    """
    site = F.xxhash64("host").alias("site")
    versions = parsed.where(F.col("article").isNotNull()).groupBy(site, "article").agg(F.first("heads").alias("heads"))
    counts = versions.select("site", F.explode(F.array_distinct(F.flatten("heads"))).alias("head")).groupBy("site", "head").count()
    return (counts.where(F.col("count") >= MIN_PAGES).join(hosts_needed(parsed).select(site, "needed"), "site")
            .where("count >= needed").select("site", "head"))


def common_places(parsed: DataFrame, common: DataFrame) -> DataFrame:
    """(page, place) of the article blocks in which a common sentence begins."""
    blocks = parsed.select("page", F.xxhash64("host").alias("site"), F.posexplode("heads").alias("place", "heads"))
    places = blocks.select("page", "place", "site", F.explode("heads").alias("head"))
    return places.join(common, ["site", "head"], "left_semi").select("page", "place").distinct()


def article_cuts(parsed: DataFrame, places: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """(page, cuts): by place, what is left of the article blocks at ``places`` without the runs that most articles of their host have."""
    blocks = parsed.select("page", "host", F.col("article").alias("content"), F.posexplode("inside").alias("place", "block"))
    found = blocks.join(places, ["page", "place"], "left_semi")
    left = unique_runs(found.select("host", "block", "content"), min_words, hosts_needed(parsed), ARTICLE_SKETCH)
    return (found.join(left, ["host", "block"], "left").select("page", "place", F.coalesce("kept", F.lit("")).alias("kept")).distinct()
            .groupBy("page").agg(F.map_from_entries(F.collect_list(F.struct("place", "kept"))).alias("cuts")))


def with_content(blocks: DataFrame) -> DataFrame:
    """(host, block, content) of the blocks; pages with the same content are versions of one page."""
    times = blocks.groupBy("host", "block").agg(F.count("*").alias("times"))
    mark = F.struct(F.size(F.split("block", " ")) / F.col("times"), F.xxhash64("block").alias("content"))
    marks = blocks.join(times, ["host", "block"]).groupBy("page").agg(F.max("article").alias("article"), F.max(F.when(~F.col("named"), mark)).alias("mark"))
    contents = marks.select("page", F.coalesce("article", "mark.content", F.lit(0)).alias("content"))
    return blocks.join(contents, "page").select("host", "block", "content")


def unique_runs(blocks: DataFrame, min_words: int = MIN_WORDS, hosts: DataFrame | None = None, sketch: int = _SKETCH) -> DataFrame:
    """(host, block, kept): what is left of each block (columns host, block, content) without the boilerplate of its host.

    ``hosts`` says how many contents must share a run (columns host, needed).
    """
    if hosts is None:
        needed = F.least(F.lit(MIN_PAGES), F.theta_sketch_estimate(F.theta_sketch_agg("content", sketch)))
        hosts = blocks.groupBy("host").agg(needed.alias("needed"))
    blocks = blocks.groupBy("host", "block").agg(F.theta_sketch_agg("content", sketch).alias("contents")).withColumn("words", F.split("block", " "))
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - min_words + 1, F.lit(1)))
    heads = F.transform(starts, lambda i: F.array_join(F.slice("words", i, min_words), " "))
    suffixes = blocks.select("host", "block", "contents", F.posexplode(heads).alias("start", "head"))
    found = suffixes.groupBy("host", "head").agg(F.theta_sketch_estimate(F.theta_union_agg("contents", sketch)).alias("found")).where("found > 1")
    shared = found.join(hosts, "host").where("found >= needed").select("host", "head")
    covered = suffixes.join(shared, ["host", "head"]).groupBy("host", "block").agg(F.collect_set("start").alias("covered"))
    inside = lambda i: F.exists("covered", lambda start: (start <= i) & (i < start + min_words))
    kept = F.when(F.col("covered").isNull(), F.col("block")).otherwise(F.array_join(F.filter("words", lambda _, i: ~inside(i)), " "))
    return blocks.join(covered, ["host", "block"], "left").select("host", "block", kept.alias("kept")).where("kept <> ''")
