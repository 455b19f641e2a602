"""Extract the main text of web pages with site style trees.

Pages of one site share templates. Their element trees are merged into one
style tree per host: for each branch it holds how the element looks
(attributes and children) and which texts stand in it. A branch whose looks
and texts repeat from page to page has high entropy over the pages, so low
importance, and is removed from each page, unless it stands in an article or main
element. Elements that HTML itself or their
class marks as navigation, adverts, forms, notices or comments go as well.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, LongType, StringType, StructField, StructType

from kestrel.llm.common import read_table, write_stage

#: Branches below this importance go, on hosts with so many pages at least.
LEAST_IMPORTANCE, LEAST_PAGES = 0.3, 10
#: Share of the contents in a branch's importance; its looks have the rest.
CONTENT_SHARE = 0.9
#: Parts that each host's pages are dealt into, so that no task holds a large host.
HOST_SHARES = 32

TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|svg|title|iframe|select|button)\b(?:[^>\"']|\"[^\"]*\"|'[^']*')*>"
                   r".*?(?:</\1\s*>|\Z)|<(/?)([a-z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?/][^>]*>", re.S | re.I)
ATTRIBUTE = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike "
                   "strong sub sup time tt u var wbr img".split())
#: Opening one of these ends an open element of the same group, up to the nearest element of the second set.
CLOSES = {tag: group for group in ("li", "dt dd", "tr", "td th", "option") for tag in group.split()}
ENDS_PARAGRAPH = frozenset("address article aside blockquote div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr "
                           "main nav ol p pre section table ul".split())
SCOPES = frozenset("ul ol dl table article section div main body aside nav".split())
NOISE_TAGS = frozenset("head nav footer aside form dialog menu fieldset".split())
NOISE_WORDS = re.compile(r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notices?|alert|popup|modal|sidebar|"
                         r"nav|navbar|navigation|menu|breadcrumbs?|pagination|footer|masthead|comments?|disqus|replies|respond|share|social|"
                         r"related|newsletter|subscribe|login|complementary|contentinfo|search)(?:$|[\s_-])", re.I)


def page_blocks(html: str | None) -> list[tuple[str, int, bool, bool, str]]:
    """Text blocks of a page in order: branch, hash of its element's looks, marked as noise, in the article, text.

    A branch is the path of block elements from the root. Broken markup is read
    as browsers do: open paragraphs and list items end where the next begins.
    """
    stack: list[tuple[str, str, bool, bool]] = [("", "", False, False)]  # tag, path, noise, in article
    blocks, buffer, owner, at, html = [], [], stack[0], 0, html or ""

    def flush() -> None:
        text = " ".join("".join(buffer).split())
        buffer.clear()
        if text:
            blocks.append((owner[1], xxhash.xxh64_intdigest(owner[1].rpartition("/")[2]) >> 1, owner[2], owner[3], text))

    def close(tags: frozenset | set, stops: frozenset = frozenset()) -> None:
        for n in range(len(stack) - 1, 0, -1):
            if stack[n][0] in tags:
                del stack[n:]
                return
            if stack[n][0] in stops:
                return

    for found in TOKEN.finditer(html):
        if found.start() > at:
            buffer.append(unescape(html[at:found.start()]))
        at, tag = found.end(), (found[3] or "").lower()
        if not tag:
            if found[1] and found[1].lower() not in ("script", "style"):
                buffer.append(" ")
            continue
        if tag in INLINE:
            continue
        flush()
        if found[2]:
            close({tag})
        elif tag not in VOID:
            if tag in ENDS_PARAGRAPH:
                close({"p"}, SCOPES)
            if tag in CLOSES:
                close(set(CLOSES[tag].split()), SCOPES)
            marks = " ".join(sorted(a or b or c for _, a, b, c in ATTRIBUTE.findall(found[4])))
            _, path, noise, inside = stack[-1]
            noise = noise or tag in NOISE_TAGS or tag == "header" and not inside or bool(marks and NOISE_WORDS.search(marks))
            looks = tag + ("." + re.sub(r"[\s/]+", ".", marks) if marks else "")
            stack.append((tag, f"{path}/{looks}", noise, inside or tag in ("article", "main")))
        owner = stack[-1]
    if at < len(html):
        buffer.append(unescape(html[at:]))
    flush()
    return blocks


BLOCK = StructType([StructField("branch", StringType()), StructField("looks", LongType()), StructField("noise", BooleanType()),
                    StructField("inside", BooleanType()), StructField("text", StringType())])


def parse_pages(pages: DataFrame) -> DataFrame:
    """Pages (page_id, url, html) as page_id, url, host and blocks."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("branch", pa.string()), ("looks", pa.int64()), ("noise", pa.bool_()),
                                   ("inside", pa.bool_()), ("text", pa.string())]))
        names = [f.name for f in BLOCK]
        for whole in batches:
            for first in range(0, len(whole), 200):
                batch = whole.slice(first, 200)
                blocks = [[dict(zip(names, block)) for block in page_blocks(html)] for html in batch.column("html").to_pylist()]
                yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(blocks, kind)],
                                                 ["page_id", "url", "blocks"])

    source = pages.select("page_id", "url", "html")
    parsed = source.mapInArrow(run, StructType([source.schema["page_id"], source.schema["url"], StructField("blocks", ArrayType(BLOCK))]))
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/@?#]*@)?([^/:?#]*)", 1))
    return parsed.withColumn("host", host)


def style_tree(parsed: DataFrame) -> DataFrame:
    """Importance of each branch of each host's merged pages: host, branch, n_pages, importance.

    Importance is 1 less the mean entropy of the branch's contents and looks over
    LEAST_PAGES equal parts of the host's pages: 0 for what every page repeats, and
    1 for what stands in one part or less. So an equal share of the pages gives an
    equal importance on hosts of any size. Copies of a text count as one content.
    """
    # Counts of equal nodes are small, so they are kept rather than the pages; first nodes count the pages.
    nodes = write_stage(
        parsed.select("host", F.posexplode_outer("blocks").alias("place", "block"))
        .groupBy("host", "block.branch", "block.looks", F.xxhash64("block.text").alias("content"))
        .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.coalesce("place", F.lit(0)) == 0).alias("firsts")), "page-nodes")
    pages = nodes.groupBy("host").agg(F.sum("firsts").alias("n_pages")).where(F.col("n_pages") >= LEAST_PAGES)

    def spread(feature: str) -> DataFrame:
        counts = nodes.where("branch is not null").groupBy("host", "branch", feature).agg(F.sum("n").alias("n")).join(pages, "host")
        parts = F.least(F.lit(1.0), F.col("n") / F.col("n_pages")) * LEAST_PAGES
        entropy = F.log(F.greatest(F.lit(1.0), parts)) / math.log(LEAST_PAGES)
        return counts.groupBy("host", "branch").agg(F.avg(1 - entropy).alias(feature), F.first("n_pages").alias("n_pages"))

    return (spread("content").join(spread("looks").drop("n_pages"), ["host", "branch"])
            .select("host", "branch", "n_pages", (CONTENT_SHARE * F.col("content") + (1 - CONTENT_SHARE) * F.col("looks")).alias("importance")))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Main text of each page: page_id, url, text, one row per input row.

    Blocks are joined by one space. If a page has an article or main element,
    only text in it counts, and all of it stays however often it recurs. A host whose every branch repeats, such as one with
    copies of a single page, loses nothing to its style tree. Null and empty
    pages give an empty text; pages without a url share one host. Repeated rows
    are kept, and other columns are ignored.

    Pages are parsed twice, for the tree and for the text, which costs less
    than storing them parsed.
    """
    parsed = parse_pages(pages)
    tree = write_stage(style_tree(parsed), "style-tree")
    telling = tree.groupBy("host").agg(F.max("importance").alias("best")).where(F.col("best") >= LEAST_IMPORTANCE)
    removed = (tree.where(F.col("importance") < LEAST_IMPORTANCE).join(telling, "host", "left_semi")
               .groupBy("host").agg(F.collect_set(F.xxhash64("branch")).alias("removed"))
               .withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(HOST_SHARES - 1)))))
    good = F.filter("blocks", lambda b: ~b["noise"])
    main = F.when(F.exists("good", lambda b: b["inside"]), F.filter("good", lambda b: b["inside"])).otherwise(F.col("good"))
    texts = (parsed.select("page_id", "url", "host", good.alias("good")).select(
        "page_id", "url", "host", F.pmod(F.xxhash64("page_id", "url"), F.lit(HOST_SHARES)).cast("int").alias("share"),
        F.transform(main, lambda b: F.struct(F.when(~b["inside"], F.xxhash64(b["branch"])).alias("branch"), b["text"].alias("text"))).alias("main")))
    kept = F.filter("main", lambda b: ~F.coalesce(F.array_contains(F.col("removed"), b["branch"]), F.lit(False)))
    return (texts.join(removed, ["host", "share"], "left")
            .select("page_id", "url", F.array_join(F.transform(kept, lambda b: b["text"]), " ").alias("text")))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text and its length of every page."""
    return extract_main_text(read_table(spark, data_dir, "pages")).withColumn("n_chars", F.char_length("text").cast("long"))
