"""Main text of web pages, by comparing pages whose addresses are near.

Pages of one site share their frame: menus, notices, footers. Each page is cut into lines of text, one for each block, and
compared with the pages of its host whose paths are nearest, up to ``NEAR`` on each side. A line is frame and goes if it is in
the longest common subsequence with every one of them; passages that only some of them repeat stay. Lines inside an article
element are never taken for frame, and lines inside a menu, form or the like never for text, shared or not. Names of classes
prove little: inside an article, those that speak of adverts, comments and the like only let the comparison decide. On a page
without an article element such parts go if they hold less text than the rest, else the comparison decides there too.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from hashlib import md5
from uuid import uuid4

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claro.sources.storage import require_checkpoint_dir

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?P<raw>script|style|template|noscript|textarea|title|svg|iframe)\b.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<rest>(?:\"[^\"]*\"|'[^']*'|[^'\">])*)>|<[!?][^>]*>|(?P<text>[^<]+|<)",
    re.S | re.I,
)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
#: Elements that begin a new line of text.
BLOCKS = set(
    "address article aside blockquote body caption dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 "
    "h3 h4 h5 h6 head header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
VOID = set("area base br col embed hr img input link meta source track wbr".split())
#: Elements that aren't the article, and words in classes, ids and roles that say so of what may be part of it.
FRAMES = set("aside button dialog footer form head header menu nav select".split())
FRAME_WORDS = set(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie "
    "cookies footer header menu modal nav navbar navigation newsletter notice notices popup promo related search share "
    "sidebar social sponsored subscribe widget".split()
)
ARTICLES = {"article", "main"}
OPEN, ARTICLE, FRAME, DOUBTFUL, NAMED = range(5)
NEAR = 3
#: Pages cut into lines, without those that no comparison needs; ``content`` is the same for copies.
CUT = (
    "page_id string, url string, host string, path string, row long, text string, "
    "lines array<struct<role: int, line: string>>, content string"
)


def role(tag: str, rest: str, within: int) -> int:
    """What an element's text is, from its tag, its names and what it stands in."""
    if within == FRAME or tag in FRAMES:
        return FRAME
    if tag in ARTICLES:
        return ARTICLE
    if within in (OPEN, ARTICLE) and "=" in rest:
        words = {w for found in NAMES.findall(rest) for w in re.split(r"[^a-z]+", "".join(found).lower())}
        if words & FRAME_WORDS:
            return DOUBTFUL if within == ARTICLE else NAMED
    return within


def lines(page: str) -> list[tuple[int, str]]:
    """(role, text) of the page's blocks in order; character references decoded, white space made single spaces."""
    found: list[tuple[int, str]] = []
    stack: list[tuple[str, int]] = []
    opened: Counter[str] = Counter()
    parts: list[str] = []
    now = OPEN

    def close() -> None:
        if text := " ".join(html.unescape("".join(parts)).split()):
            found.append((now, text))
        parts.clear()

    for match in TOKEN.finditer(page):
        if (text := match["text"]) is not None:
            parts.append(text)
            continue
        if not match["tag"]:
            continue
        tag = match["tag"].lower()
        if tag == "br":
            parts.append(" ")
        if tag in BLOCKS:
            close()
        if match["end"]:
            while opened[tag]:  # what wasn't closed inside the element ends with it
                inner = stack.pop()[0]
                opened[inner] -= 1
                if inner == tag:
                    break
        elif tag not in VOID:
            opened[tag] += 1
            stack.append((tag, role(tag, match["rest"], stack[-1][1] if stack else OPEN)))
        then = stack[-1][1] if stack else OPEN
        if then != now:
            close()
            now = then
    close()
    return found


def common(one: list[str], two: list[str]) -> set[int]:
    """Places in ``one`` of a longest common subsequence with ``two``.

    Each line of ``one`` is one step on a row of bits with a place for every line of ``two``; lines that only one side has
    are left out first.
    """
    shared = set(one) & set(two)
    places = [i for i, x in enumerate(one) if x in shared]
    other = [x for x in two if x in shared]
    masks: dict[str, int] = {}
    for j, x in enumerate(other):
        masks[x] = masks.get(x, 0) | 1 << j
    full = (1 << len(other)) - 1
    row, rows = full, []
    for i in places:
        matched = row & masks[one[i]]
        row = (row + matched | row - matched) & full
        rows.append(row)
    found, j = set(), len(other)
    for at in range(len(places) - 1, -1, -1):
        before = rows[at - 1] if at else full
        here = (~rows[at] & (1 << j) - 1).bit_count()
        if here == (~before & (1 << j) - 1).bit_count():
            continue
        found.add(places[at])
        bit = ~rows[at] & (1 << j) - 1
        j = bit.bit_length() - 1  # the place in ``two`` that this line takes
    return found


def apart(page: list[tuple[int, str]]) -> bool:
    """Whether parts named like frame, outside an article, hold less text than the rest, so that their names are believed."""
    named, rest = (sum(len(x) for r, x in page if r == own) for own in (NAMED, OPEN))
    return named < rest


def candidates(page: list[tuple[int, str]]) -> list[tuple[bool, str]]:
    """The lines that may be text, in order, each with whether a comparison must decide it."""
    roles = {r for r, _ in page}
    if roles & {ARTICLE, DOUBTFUL}:
        return [(r == DOUBTFUL and ARTICLE in roles, x) for r, x in page if r in (ARTICLE, DOUBTFUL)]
    believed = apart(page)
    return [(True, x) for r, x in page if r == OPEN or r == NAMED and not believed]


def main_text(page: list[tuple[int, str]], near: list[list[tuple[int, str]]]) -> str:
    """The text of a page given as lines, beside the pages near it, if any."""
    own = candidates(page)
    asked = [i for i, (ask, _) in enumerate(own) if ask]
    marked = any(r == ARTICLE for r, _ in page)
    for other in near:
        # An advert that only the other page has may quote this one's text.
        passed = {ARTICLE} if marked or not apart(other) else {ARTICLE, NAMED}
        shared = common([own[i][1] for i in asked], [x for r, x in other if r not in passed])
        asked = [i for k, i in enumerate(asked) if k in shared]
    frame = set(asked) if near else set()
    return "\n".join(x for i, (_, x) in enumerate(own) if i not in frame)


def around(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """For each of the sorted pages the places of the nearest ones before and after it that aren't copies of it.

    -1 and the number of pages stand for none.
    """
    content = rows["host"] + " " + rows["content"]
    starts = np.flatnonzero(content.ne(content.shift()))
    run = np.searchsorted(starts, np.arange(len(rows)), "right") - 1
    return starts[run] - 1, np.append(starts, len(rows))[run + 1]


def chain(start: int, onward: np.ndarray, steps: int = NEAR) -> list[int]:
    """``start`` and up to ``steps`` places reached from it by following ``onward``, those outside it left out."""
    found = []
    while 0 <= start < len(onward) and len(found) <= steps:
        found.append(int(start))
        start = onward[start]
    return found


def partners(pages: DataFrame) -> DataFrame:
    """row and near: for each page without a text, the rows of the pages to compare it with.

    Those are the nearest pages before and after it by host and path, copies of a page counted once and its own copies left
    out. Pages without a host, and those of a host with one content only, have none. Each sorted partition also sees the
    pages next to it in other partitions, so the result doesn't depend on where they are split.
    """
    order = ["host", "path", "url", "page_id", "row"]
    light = pages.select(*order, "content", F.col("text").isNull().alias("asks"))
    ranged = light.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("part", F.spark_partition_id())
    placed = ranged.select("host", "row", "content", "asks", "part").checkpoint()  # some 100 bytes for each page

    def outer(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        if found := list(batches):
            rows = pd.concat(found, ignore_index=True)
            before, after = around(rows)
            yield rows.iloc[sorted({*chain(0, after), *chain(len(rows) - 1, before)})]

    # The first and last pages of each partition, copies counted once, in order: at most 2 * NEAR + 2 for each.
    edges = placed.mapInPandas(outer, placed.schema).toPandas()
    edge_before, edge_after = around(edges)

    def compared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        if not (found := list(batches)):
            return
        part = found[0]["part"].iloc[0]
        first, last = (int(np.searchsorted(edges["part"], part, side)) for side in ("left", "right"))
        left, right = chain(first - 1, edge_before), chain(last, edge_after)
        rows = pd.concat([edges.iloc[left[::-1]], *found, edges.iloc[right]], ignore_index=True)
        before, after = around(rows)
        hosts, contents, ids = (rows[c].tolist() for c in ("host", "content", "row"))
        pairs = []
        for i in np.flatnonzero(rows["asks"] & rows["part"].eq(part)).tolist():
            for j in chain(i, before)[1:] + chain(i, after)[1:]:
                if hosts[i] and hosts[j] == hosts[i] and contents[j] != contents[i]:
                    pairs.append((ids[i], ids[j]))
        yield pd.DataFrame(pairs, columns=["row", "near"])

    return placed.mapInPandas(compared, "row long, near long")


def extracted(pages: DataFrame) -> DataFrame:
    """page_id, url and text of every page; a null or empty page, or one without text, has an empty text.

    Pages are cut into lines where they are read, and written to a new folder under the shared checkpoint folder. Most texts
    are known then. Only pages with lines that a comparison must decide are joined with their partners.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        row = TaskContext.get().partitionId() << 32
        for batch in batches:
            texts, rest, contents = [], [], []
            for page in batch.pop("html"):
                found = lines(page or "")
                known = not any(ask for ask, _ in candidates(found))
                texts.append(main_text(found, []) if known else None)
                rest.append([{"role": r, "line": x} for r, x in found if not known or r != ARTICLE])
                contents.append(md5("\n".join(x for _, x in candidates(found)).encode("utf-8", "replace")).hexdigest())
            yield batch.assign(row=range(row, row + len(batch)), text=texts, lines=rest, content=contents)
            row += len(batch)

    def compared(pages: pd.Series, near: pd.Series) -> pd.Series:
        def plain(page: list[dict]) -> list[tuple[int, str]]:
            return [(x["role"], x["line"]) for x in page]

        told = [main_text(plain(page), [plain(x["lines"]) for x in others]) for page, others in zip(pages, near, strict=True)]
        return pd.Series(told, dtype=object)

    host = F.coalesce(F.lower(F.try_parse_url("url", F.lit("HOST"))), F.lit(""))
    path = F.coalesce(F.try_parse_url("url", F.lit("PATH")), F.lit(""))
    folder = f"{require_checkpoint_dir(pages.sparkSession)}/pages-{uuid4().hex}"
    placed = pages.select(F.col("page_id").cast("string"), "url", host.alias("host"), path.alias("path"), "html")
    placed.mapInPandas(read, CUT).write.parquet(folder)
    cut = pages.sparkSession.read.schema(CUT).parquet(folder).withColumn("page_id", F.col("page_id").cast("long"))
    known = cut.where("text IS NOT NULL").select("page_id", "url", "text")
    beside = partners(cut).join(cut.select(F.col("row").alias("near"), "lines"), "near")
    beside = beside.groupBy("row").agg(F.collect_list(F.struct("lines")).alias("near"))  # 2 * NEAR pages at most
    both = cut.where("text IS NULL").select("row", "page_id", "url", "lines").join(beside, "row", "left")
    text = F.pandas_udf(compared, "string")("lines", F.coalesce("near", F.array().cast("array<struct<lines: array<struct<role: int, line: string>>>>")))
    return known.unionByName(both.select("page_id", "url", text.alias("text")))


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """Main text of every page and its length."""
    return extracted(spark.read.parquet(f"{tables}/pages.parquet")).withColumn("n_chars", F.length("text").cast("long"))
