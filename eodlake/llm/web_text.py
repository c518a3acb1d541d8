"""Main text of web pages, from markup and from the difference to the page next to it.

A page is cut into text blocks.  Menus, adverts, forms and the like are dropped by
their element or class, and blocks inside an article are kept.  All other blocks are
judged by comparison: the pages of a host are put in order of their URL paths, the
lines of neighbouring pages are aligned by their longest common subsequence, and an
unmarked block that both pages share belongs to the site, not to the page.  Copies and near
copies of a page share its text too, so each is compared with the pages before and after them.
"""

from __future__ import annotations

import html
import re
import zlib
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eodlake.sources.snapshots import run_folder, write_snapshot
from eodlake.sources.tables import read_table

# Elements whose content is no text of the page.
HIDDEN = "script|style|title|noscript|template|iframe|svg|math|canvas|object|audio|video|textarea|select|button"
TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(?:svg|math)(?=[\s/>])(?:[^>\"']|\"[^\"]*\"|'[^']*')*+(?<=/)>|<({HIDDEN})(?=[\s/>]).*?(?:</\1\s*>|\Z)|<(/?)([a-z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>|<[!?/][^>]*>",
    re.IGNORECASE | re.DOTALL,
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog dir div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6"
    " head header hr html legend li main menu nav ol optgroup option p pre search section summary table tbody td tfoot th thead tr ul".split()
)
# A start tag of these ends an open one of the same name in the same container.
SELF_CLOSING = frozenset("p li dt dd td th tr option".split())
SITE_ELEMENTS = frozenset("nav aside footer form menu dialog".split())
ARTICLE_ELEMENTS = frozenset("article main".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Words in a class, id or role that mark parts of the site around the text.
SITE_WORDS = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer menu modal nav navbar"
    " navigation newsletter notice notices popup promo related reply respond share sharing sidebar social sponsor sponsored subscribe widget".split()
)
MARKS = re.compile(r"\b(class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.IGNORECASE)
# These hold the text itself; their classes tell what else stands in or beside them, as in "has-sidebar".
TEXT_ELEMENTS = ARTICLE_ELEMENTS | {"html", "body"}
# Of two near copies, one shares at least this part of its text with the other.
COPY_SHARE = 0.75
PAGE_LINES = ("id", "lines", "kept", "sizes")
# Pages in order are searched for the ends of rows of copies in blocks of two to this power.
BLOCK_BITS = 12


def _names_site_part(element: str, attributes: str, in_article: bool) -> bool:
    """Whether a class, id or role says that an element belongs to the site around the text.

    Inside an article only whole names count, and elsewhere also words in them, as in "site-footer".  Ids of headings
    and sections are made from their titles, so those of headings never count and those of sections only as a whole.
    """
    if not attributes or element in TEXT_ELEMENTS:
        return False
    for attribute, value in MARKS.findall(attributes):
        by_title = attribute.lower() == "id" and (element == "section" or element in HEADINGS)
        if by_title and element in HEADINGS:
            continue
        value = value.strip("\"'").lower()
        if not SITE_WORDS.isdisjoint(value.split() if in_article or by_title else re.split(r"[^a-z]+", value)):
            return True
    return False


def page_blocks(page: str) -> list[tuple[str, bool]]:
    """``(text, inside an article)`` of each block outside menus, adverts and the like, in page order.

    White space inside a block becomes one space; empty blocks are left out.
    """
    found: list[tuple[str, bool]] = []
    text: list[str] = []
    stack: list[tuple[str, bool, bool]] = []  # name, inside a dropped part, inside an article
    count: Counter[str] = Counter()
    state = (False, False)

    def flush() -> None:
        line = " ".join(html.unescape("".join(text)).split())
        if line and not state[0]:
            found.append((line, state[1]))
        text.clear()

    def close(name: str) -> None:
        while stack:
            top = stack.pop()[0]
            count[top] -= 1
            if top == name:
                return

    at = 0
    for m in TOKEN.finditer(page):
        text.append(page[at : m.start()])
        at = m.end()
        name = (m[3] or "").lower()
        if not name:
            continue
        if name in BLOCKS:
            flush()
        elif name == "br":
            text.append(" ")
        if m[2]:
            if count[name]:
                close(name)
        elif name not in VOID and not m[4].endswith("/"):
            if name in SELF_CLOSING and count[name]:
                for k in range(len(stack) - 1, -1, -1):
                    if stack[k][0] == name:
                        close(name)
                        break
                    if stack[k][0] in BLOCKS:
                        break
            site = name in SITE_ELEMENTS or (name == "header" and not state[1]) or _names_site_part(name, m[4], state[1])
            # A page has one main element, so a part around it is no menu or advert, whatever its class.
            stack.append((name, (state[0] and name != "main") or site, state[1] or name in ARTICLE_ELEMENTS))
            count[name] += 1
        state = stack[-1][1:] if stack else (False, False)
    text.append(page[at:])
    flush()
    return found


def shared_lines(a: list[int], b: list[int]) -> tuple[list[int], list[int]]:
    """Places, in ``a`` and in ``b``, of a longest common subsequence."""
    both = set(a) & set(b)
    at_a, at_b = [i for i, x in enumerate(a) if x in both], [i for i, x in enumerate(b) if x in both]
    where: dict[int, int] = {}
    for i, k in enumerate(at_a):
        where[a[k]] = where.get(a[k], 0) | 1 << i
    full = (1 << len(at_a)) - 1
    # Bit i of a row is 0 where line i makes the subsequence longer.
    rows = [full]
    for k in at_b:
        hit = rows[-1] & where[b[k]]
        rows.append(((rows[-1] + hit) | (rows[-1] - hit)) & full)
    i, j = len(at_a), len(at_b)
    in_a, in_b = [], []
    while i and j:
        if rows[j] >> (i - 1) & 1:
            i -= 1
        elif not rows[j - 1] >> (i - 1) & 1:
            j -= 1
        else:
            i, j = i - 1, j - 1
            in_a.append(at_a[i])
            in_b.append(at_b[j])
    return in_a[::-1], in_b[::-1]


def _parse(batches: Iterator[pa.RecordBatch], with_text: bool) -> Iterator[pa.RecordBatch]:
    """Each page's blocks: hashes, article marks and bytes, or the URL and the packed text."""
    for batch in batches:
        first, second, third = [], [], []
        for page in batch.column(batch.num_columns - 1):
            blocks = page_blocks(page.as_py() or "")
            if with_text:
                first.append(zlib.compress("\n".join(line for line, _ in blocks).encode("utf-8", "surrogatepass"), 1))
            else:
                data = [line.encode("utf-8", "surrogatepass") for line, _ in blocks]
                first.append([xxhash.xxh3_64_intdigest(line) - 2**63 for line in data])
                second.append([kept for _, kept in blocks])
                third.append([len(line) for line in data])
        if with_text:
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(first, pa.binary())], names=["id", "url", "body"])
        else:
            columns = [pa.array(first, pa.list_(pa.int64())), pa.array(second, pa.list_(pa.bool_())), pa.array(third, pa.list_(pa.int32()))]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=list(PAGE_LINES))


def _compare(batches: Iterator[pa.RecordBatch], both: bool) -> Iterator[pa.RecordBatch]:
    """Unmarked blocks that a page shares with another one, for the page or for ``both``.

    Near copies drop nothing; their row has the number of the page instead.
    """
    for batch in batches:
        ids, drop, copies = [], [], []
        for r in batch.to_pylist():
            places = shared_lines(r["lines"], r["other_lines"])
            sides = list(zip((r["id"], r["other_id"]), (r["kept"], r["other_kept"]), (r["sizes"], r["other_sizes"]), places))
            if any(sum(sizes[i] for i in shared) >= COPY_SHARE * sum(sizes) for _, _, sizes, shared in sides):
                ids.append(r["id"])
                drop.append(None)
                copies.append(r["number"])
                continue
            for own, kept, _, shared in sides if both else sides[:1]:
                shared = [i for i in shared if not kept[i]]
                if shared:
                    ids.append(own)
                    drop.append(shared)
                    copies.append(None)
        columns = [pa.array(ids, batch.schema.field("id").type), pa.array(drop, pa.list_(pa.int32())), pa.array(copies, pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, names=["id", "drop", "copy"])


def _assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = []
        for body, drop in zip(batch.column(2), batch.column(3)):
            text = zlib.decompress(body.as_py()).decode("utf-8", "surrogatepass")
            if drop.is_valid:
                gone = set(drop.as_py())
                text = "\n".join(line for i, line in enumerate(text.split("\n")) if i not in gone)
            texts.append(text)
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())], names=["id", "url", "text"])


def in_url_order(pages: DataFrame, folder: str) -> DataFrame:
    """``id, host, number``: pages with a URL, numbered by host, path and id.

    The order comes from a range sort, so a host with many pages spreads over many
    tasks.  The sorted ids are stored in ``folder``, which keeps the numbers fixed.
    """
    host = F.lower(F.regexp_extract("url", r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//([^/?#]*)", 1))
    path = F.regexp_extract("url", r"^(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//[^/?#]*)?([^?#]*)", 1)
    keys = ["host", "path", "id"]
    placed = pages.filter(F.col("url").isNotNull()).select("id", host.alias("host"), path.alias("path"))
    placed = placed.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("row", F.monotonically_increasing_id())
    stored = write_snapshot(placed.select("id", "host", "row"), folder, "url_order").withColumn("part", F.shiftright("row", 33))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = stored.groupBy("part").count().withColumn("offset", F.coalesce(F.sum("count").over(before), F.lit(0)))
    return stored.join(F.broadcast(sizes), "part").select("id", "host", (F.col("row") - F.shiftleft("part", 33) + F.col("offset")).alias("number"))


def beyond_copies(numbers: DataFrame, copies: DataFrame) -> DataFrame:
    """``number, other``: for pages in a row of near copies, the pages before and after that row.

    ``copies`` has the ``number`` of each page that the next one copies.  Pages next to the
    other one are left out.  The search runs in blocks of pages, so a long row spreads over tasks.
    """
    ends = numbers.join(copies.withColumn("copied", F.lit(True)), "number", "left")
    ends = ends.select("number", F.shiftright("number", BLOCK_BITS).alias("block"), F.when(F.col("copied").isNull(), F.col("number")).alias("end"))
    in_block, in_order = Window.partitionBy("block").orderBy("number"), Window.orderBy("block")
    ahead, back = (0, Window.unboundedFollowing), (Window.unboundedPreceding, -1)
    blocks = ends.groupBy("block").agg(F.min("end").alias("low"), F.max("end").alias("high"))
    blocks = blocks.select(
        "block",
        F.min("low").over(in_order.rowsBetween(1, Window.unboundedFollowing)).alias("later"),
        F.max("high").over(in_order.rowsBetween(*back)).alias("earlier"),
    )
    found = ends.select(
        "number", "block", F.min("end").over(in_block.rowsBetween(*ahead)).alias("last"), F.max("end").over(in_block.rowsBetween(*back)).alias("before")
    ).join(F.broadcast(blocks), "block")
    after, before = F.coalesce("last", "later") + 1, F.coalesce("before", "earlier")
    others = F.array(F.when(after > F.col("number") + 1, after), F.when(before < F.col("number") - 1, before))
    return found.select("number", F.explode(others).alias("other")).filter("other is not null")


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``id_col, url_col, text``: the main text of every page, its blocks joined by line feeds.

    A NULL or empty page, or one without main text, has an empty text.  A page without a URL is
    compared with none, and a page whose host has only near copies of it keeps its unmarked
    blocks.  ``id_col`` must not repeat.  The longest common subsequence of two
    pages needs memory for the square of the lines they share.
    """
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"))
    id_type = rows.schema["id"].dataType.simpleString()
    folder = run_folder(pages.sparkSession, "web_text")
    numbered = in_url_order(rows, folder)
    lines = rows.select("id", "html").mapInArrow(lambda x: _parse(x, False), f"id {id_type}, lines array<bigint>, kept array<boolean>, sizes array<int>")
    here = write_snapshot(numbered.join(lines, "id"), folder, "page_lines")
    others = here.select(F.col("number").alias("other"), "host", *[F.col(c).alias(f"other_{c}") for c in PAGE_LINES])

    def compared(pairs: DataFrame, both: bool) -> DataFrame:
        shared = pairs.join(others, ["other", "host"]).filter(F.arrays_overlap("lines", "other_lines"))
        return shared.mapInArrow(lambda x: _compare(x, both), f"id {id_type}, drop array<int>, copy bigint")

    next_to = write_snapshot(compared(here.withColumn("other", F.col("number") + 1), True), folder, "neighbours")
    further = beyond_copies(here.select("number"), next_to.filter("copy is not null").select(F.col("copy").alias("number")))
    drop = next_to.union(compared(here.join(further, "number"), False)).filter("drop is not null")
    drop = drop.groupBy("id").agg(F.flatten(F.collect_list("drop")).alias("drop"))
    packed = rows.mapInArrow(lambda x: _parse(x, True), f"id {id_type}, url string, body binary")
    texts = packed.join(drop, "id", "left").select("id", "url", "body", "drop").mapInArrow(_assemble, f"id {id_type}, url string, text string")
    return texts.toDF(id_col, url_col, "text")


def page_texts(spark, tables: str) -> DataFrame:
    """The main text of every page with its length in characters."""
    texts = extract_main_text(read_table(spark, tables, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))
