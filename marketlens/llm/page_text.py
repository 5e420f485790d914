"""Main text of web pages by comparing neighbouring pages of a host.

Pages are ordered by host and URL path. Each page's text lines are aligned with those of its neighbours by
longest common subsequence; lines they share come from the site's template and are deleted. Neighbours
with exactly the same lines are copies and say nothing about the template.

Differencing alone errs on hosts with a single page and on articles that quote or copy each other. So the
markup is checked as well: lines inside an ``article`` or ``main`` element are never deleted for being
shared, and lines in navigation, adverts, comments and the like are always deleted. Some sites put a form or an
element named like furniture around the whole page: an article in a form counts as any other, and where a page marks
no article elsewhere, what such wrappers hold is its text if it is longer than the text outside. Furniture inside an article
goes too, unless the article holds nothing else.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.words import text_slices
from marketlens.session import materialize

#: Elements whose content isn't text.
_HIDDEN = "script style noscript template svg math iframe object canvas textarea title"
#: Elements around an article.
_AROUND = set("nav footer aside dialog button select menu head".split())
#: Whole class names, ids and roles that mark such elements.
_AROUND_NAMES = set(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments cookie cookies disqus"
    " footer header masthead menu modal nav navbar navigation newsletter notice notices popup promo related"
    " replies search share sharing sidebar social sponsor sponsored subscribe toolbar".split()
)
#: Parts of names that mark adverts and comments wherever they stand, as in ``ad-slot`` or ``comment-list``.
_ADVERT_PARTS = set("ad ads advert adverts advertisement advertising sponsored".split())
_COMMENT_PARTS = set("comment comments disqus replies".split())
_PART = re.compile(r"[-_]+")
_MAIN_NAMES = {"main", "main-content", "main_content", "maincontent"}
_INLINE = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike"
    " strong sub sup time tt u var wbr".split()
)
_VOID = set("area base br col embed hr img input link meta param source track wbr".split())
_PIECE = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({_HIDDEN.replace(' ', '|')})\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)(?:>|\Z)|<[!?/][^>]*(?:>|\Z)|[^<]+|<",
    re.IGNORECASE | re.DOTALL,
)
_NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
_INSIDE, _AROUND_IT, _OPEN, _FORM, _WRAPPED, _DOUBTFUL = 1, 2, 0, 3, 4, 5


def _place(tag: str, where: int, names: set[str], unwanted: bool) -> int:
    """Where the text of a block lies, given where the block lies, its names and whether these mark an advert or comments."""
    if tag == "main":
        return _INSIDE
    if unwanted:
        return _AROUND_IT
    if tag == "article" and where in (_OPEN, _FORM, _INSIDE, _DOUBTFUL):
        return _INSIDE  # whatever its names
    if tag in _AROUND or names & _AROUND_NAMES or (tag == "header" and where not in (_INSIDE, _WRAPPED)):
        # a name alone may also be that of the only part with text
        return _DOUBTFUL if where in (_INSIDE, _DOUBTFUL) and tag not in _AROUND else _AROUND_IT
    if where in (_AROUND_IT, _WRAPPED):
        return _WRAPPED if tag == "article" else where
    if tag == "form":
        return _FORM
    return _INSIDE if names & _MAIN_NAMES else where


def page_lines(html: str) -> list[tuple[str, int]]:
    """The text lines of a page, one per block, each with where it lies.

    That is in an article, around one, in a form, in an article inside furniture, in furniture inside an article, or open.
    """
    lines: list[tuple[str, int]] = []
    text: list[str] = []
    stack: list[tuple[str, int]] = []

    def end_line() -> None:
        if text:
            line = " ".join(unescape("".join(text)).split())
            if line:
                lines.append((line, stack[-1][1] if stack else _OPEN))
            text.clear()

    for piece in _PIECE.finditer(html):
        closing, tag = piece[2], (piece[3] or "").lower()
        if not tag:
            hidden = stack and stack[-1][0] in _INLINE and stack[-1][1] == _AROUND_IT
            if not hidden and (piece[0][0] != "<" or piece[0] == "<"):
                text.append(piece[0])
            continue
        if tag not in _INLINE:
            end_line()
            if stack and stack[-1][0] == "p":  # a block ends the paragraph before it
                stack.pop()
        if tag in _VOID:
            continue
        if closing:
            depth = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == tag), None)
            if depth is not None:
                del stack[depth:]
            continue
        where = stack[-1][1] if stack else _OPEN
        names = {w for m in _NAMED.finditer(piece[4]) for w in (m[1] or m[2] or m[3] or "").lower().split()}
        parts = {part for name in names for part in _PART.split(name)}
        advert = not parts.isdisjoint(_ADVERT_PARTS)
        if tag in _INLINE:
            # others need no place of their own, but for those inside one of the same kind
            if advert or any(name == tag for name, _ in stack):
                stack.append((tag, _AROUND_IT if advert else where))
            continue
        if tag not in ("html", "body"):
            where = _place(tag, where, names, advert or not parts.isdisjoint(_COMMENT_PARTS))
        stack.append((tag, where))
    end_line()
    return lines


def common_lines(a: list[int], b: list[int]) -> list[tuple[int, int]]:
    """Places of a longest common subsequence in ``a`` and ``b``."""
    head = 0
    while head < min(len(a), len(b)) and a[head] == b[head]:
        head += 1
    tail = 0
    while tail < min(len(a), len(b)) - head and a[-1 - tail] == b[-1 - tail]:
        tail += 1
    where = defaultdict(list)
    for j in range(len(b) - tail - 1, head - 1, -1):
        where[b[j]].append(j)
    ends: list[int] = []  # the lowest place in b that ends a common run of each length
    chain: list[tuple] = []
    for i in range(head, len(a) - tail):
        for j in where.get(a[i], ()):
            at = bisect_left(ends, j)
            link = (i, j, chain[at - 1] if at else None)
            if at == len(ends):
                ends.append(j)
                chain.append(link)
            else:
                ends[at], chain[at] = j, link
    middle, link = [], chain[-1] if chain else None
    while link:
        middle.append(link[:2])
        link = link[2]
    ends_ = [(len(a) - k, len(b) - k) for k in range(tail, 0, -1)]
    return [(i, i) for i in range(head)] + middle[::-1] + ends_


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        hashes = []
        for html in batch["html"]:
            lines = pa.array([line for line, _ in page_lines(html.as_py() or "")], pa.string())
            own = []
            for part in text_slices(lines):
                own += part.hashes(part.offsets[:-1], part.offsets[1:]).view("int64").tolist()
            hashes.append(own)
        kept = [batch[c] for c in ("page_id", "host", "path")]
        yield pa.RecordBatch.from_arrays([*kept, pa.array(hashes, pa.list_(pa.int64()))], ["page_id", "host", "path", "lines"])


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, places = [], []
        for a, b, x, y in zip(*(batch[c].to_pylist() for c in ("page_id", "other_id", "lines", "other")), strict=True):
            if x != y and (common := common_lines(x, y)):
                ids += [a, b]
                places += [[i for i, _ in common], [j for _, j in common]]
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids, pa.int64()), pa.array(places, pa.list_(pa.int32()))], ["page_id", "shared"]
        )


def _extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = []
        for html, shared in zip(batch["html"], batch["shared"], strict=True):
            lines = page_lines(html.as_py() or "")
            deleted = {i for part in shared.as_py() or () for i in part}
            marked = any(where == _INSIDE for _, where in lines)
            if not marked and any(where == _DOUBTFUL for _, where in lines):
                marked, lines = True, [(line, _INSIDE if where == _DOUBTFUL else where) for line, where in lines]
            wrapped = sum(len(line) for line, where in lines if where in (_FORM, _WRAPPED))
            unwrapped = sum(len(line) for line, where in lines if where == _OPEN)
            text = () if marked else (_FORM, _WRAPPED) if wrapped > unwrapped else (_OPEN,)
            texts.append(
                "\n".join(
                    line
                    for i, (line, where) in enumerate(lines)
                    if where == _INSIDE or (where in text and i not in deleted)
                )
            )
        yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], pa.array(texts, pa.string())], ["page_id", "url", "text"])


def extract_page_text(pages: DataFrame) -> DataFrame:
    """The article text of every page, without the site's template around it.

    ``pages`` needs page_id, url and html; other columns are ignored. Returns one row per input row: page_id, url and text,
    with one line per block, character references decoded and white space made single. A NULL, empty or cut-off page
    gives what text it holds, maybe none. Pages without a URL are compared with each other. Pages that share a page_id
    lose the lines that any of them shares with a neighbour.
    """
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html")
    url = F.coalesce(F.col("url"), F.lit(""))
    keyed = pages.select(
        "page_id",
        F.lower(F.regexp_extract(url, r"^[^:/?#]+://([^/?#]*)", 1)).alias("host"),
        F.regexp_extract(url, r"^(?:[^:/?#]+://[^/?#]*)?([^?#]*)", 1).alias("path"),
        "html",
    )
    lines = keyed.mapInArrow(_hashed, "page_id long, host string, path string, lines array<long>")
    order = ("host", "path", "page_id")
    spread = max(1, int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    ordered = materialize(
        materialize(lines, "page_lines")
        .repartitionByRange(spread, *order)
        .sortWithinPartitions(*order)
        .withColumn("at", F.monotonically_increasing_id()),
        "page_order",
    )
    # number all pages without gaps, so that neighbours can be joined whichever partitions they lie in
    part = F.shiftright("at", 33)
    sizes = ordered.groupBy(part.alias("part")).agg(F.count(F.lit(1)).alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))  # a row per partition
    place = F.col("start") + F.col("at") - F.shiftleft("part", 33)
    placed = ordered.withColumn("part", part).join(F.broadcast(starts), "part").select(
        place.alias("place"), "host", "page_id", "lines"
    )
    after = placed.select(
        (F.col("place") - 1).alias("place"), "host", F.col("page_id").alias("other_id"), F.col("lines").alias("other")
    )
    shared = (
        placed.join(after, ["place", "host"])
        .select("page_id", "other_id", "lines", "other")
        .mapInArrow(_shared, "page_id long, shared array<int>")
        .groupBy("page_id")
        .agg(F.collect_list("shared").alias("shared"))
    )
    return pages.join(shared, "page_id", "left").mapInArrow(_extracted, "page_id long, url string, text string")
