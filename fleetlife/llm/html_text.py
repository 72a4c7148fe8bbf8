"""Extract the main text of web pages by comparing pages of one site.

Pages of a host are ordered by URL path, and each is compared with its two neighbours,
which usually share its template.  The pages' text blocks are aligned by their longest
common subsequence; blocks that both pages hold are template text.  Markup overrules the
comparison where it is clear: an article element's own text stays even if the neighbour
is a copy, and menus, forms, adverts and the like go even if they differ.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from collections.abc import Callable, Iterator
from html.parser import HTMLParser
from math import isqrt

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField

from fleetlife.llm.frames import add_columns
from fleetlife.plans.numbering import number_rows

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("""a abbr b bdi bdo cite code data del dfn em font i ins kbd label mark q s samp small
    span strike strong sub sup td th time tt u var""".split())
NEVER_TEXT = frozenset("""aside button dialog footer form head iframe menu nav noscript object option
    script select style svg template textarea title""".split())
NEVER_ROLES = frozenset("alert alertdialog banner complementary contentinfo dialog navigation search".split())
# Words in class names and ids of elements that are not part of an article.
NEVER_NAMES = frozenset("""ad ads adbox advert advertisement advertisements adverts banner breadcrumb
    breadcrumbs comment comments consent cookie cookies disqus footer gdpr login menu modal nav navbar
    navigation newsletter notice notices pagination popup promo promoted related replies respond share
    sharing sidebar signup social sponsor sponsored subscribe toolbar widget""".split())
# Words that stand beside these without giving the element another meaning.
PLAIN_NAMES = frozenset("""area bar block bottom box button buttons container content form inner item left
    list main outer page right section side site slot thread top unit user users wrap wrapper""".split())
SPLIT_NAMES = re.compile(r"[^a-z]+")
SPACE = re.compile(r"\s+")

# Where a block stands: in the article, in an element that never holds article text, or
# anywhere else.
ARTICLE, NEVER, OPEN = "article", "never", "open"


def never_article(names: str) -> bool:
    """Whether a class name or id says that an element is not part of an article.

    All words of one name must say so: ``share-buttons`` does, ``share-price`` does not.
    """
    for name in names.lower().split():
        words = set(SPLIT_NAMES.split(name)) - {""}
        if not words.isdisjoint(NEVER_NAMES) and words <= NEVER_NAMES | PLAIN_NAMES:
            return True
    return False


class BlockParser(HTMLParser):
    """Collects the text blocks of a page as ``(text, place, only links)``."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[str, str, bool]] = []
        self.stack: list[tuple[str, str]] = []
        self.open: Counter[str] = Counter()
        self.parts: list[str] = []
        self.plain = False

    def _end_block(self) -> None:
        text = SPACE.sub(" ", "".join(self.parts)).strip()
        if text:
            self.blocks.append((text, self.stack[-1][1] if self.stack else OPEN, not self.plain))
        self.parts, self.plain = [], False

    def _close(self, tag: str) -> None:
        """Close the innermost open ``tag`` and all that is open inside it."""
        while self.open[tag]:
            name, _ = self.stack.pop()
            self.open[name] -= 1
            if name == tag:
                break

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE and tag != "br":
            self._end_block()
            self._close("p")
        elif tag in ("br", "td", "th"):
            self.parts.append(" ")
        if tag in VOID:
            return
        place = self.stack[-1][1] if self.stack else OPEN
        if place != NEVER:
            found = dict(attrs)
            names = f"{found.get('class') or ''} {found.get('id') or ''}"
            if (tag in NEVER_TEXT or found.get("role") in NEVER_ROLES or "hidden" in found
                    or tag == "header" and not self.open["article"]
                    or tag not in ("html", "body", "article", "main") and never_article(names)
                    or tag == "article" and not {"comment", "comments"}.isdisjoint(SPLIT_NAMES.split(names.lower()))):
                if tag in INLINE:
                    self._end_block()
                place = NEVER
            elif tag in ("article", "main"):
                place = ARTICLE
        self.stack.append((tag, place))
        self.open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in VOID or not self.open[tag]:
            return
        if tag not in INLINE or self.stack[-1][1] == NEVER:
            self._end_block()
        self._close(tag)

    def handle_data(self, data: str) -> None:
        self.parts.append(data)
        self.plain = self.plain or not self.open["a"] and not data.isspace()


def text_blocks(html: bytes | None) -> list[tuple[str, str, bool]]:
    """The blocks of a page in order; scripts, styles and comments give none."""
    parser = BlockParser()
    parser.feed((html or b"").decode())
    parser.close()
    parser._end_block()
    return parser.blocks


def common_lines(left: list[int], right: list[int]) -> list[int]:
    """Positions in ``left`` of a longest common subsequence with ``right``.

    For each beginning of ``left`` a number has a 0 bit wherever one more line of ``right``
    makes the common subsequence longer.  Going back through these numbers gives the matches.
    Only some of them are kept and the others computed again, so long pages need little memory.
    """
    places: dict[int, int] = {}
    for at, line in enumerate(right):
        places[line] = places.get(line, 0) | 1 << at
    every = (1 << len(right)) - 1

    def extend(row: int, lines: list[int]) -> list[int]:
        rows = [row]
        for line in lines:
            match = row & places.get(line, 0)
            row = (row + match | row - match) & every
            rows.append(row)
        return rows

    step = isqrt(len(left)) + 1
    starts = [every]
    for at in range(0, len(left), step):
        starts.append(extend(starts[-1], left[at:at + step])[-1])
    found, j = [], len(right)
    for block in reversed(range(len(starts) - 1)):
        first = block * step
        rows = extend(starts[block], left[first:first + step])
        i = len(rows) - 1
        while i and j:
            if rows[i] >> j - 1 & 1:
                j -= 1
                continue
            i -= 1
            if rows[i] >> j - 1 & 1:
                found.append(first + i)
                j -= 1
    return found[::-1]


def main_text(blocks: list[tuple[str, str, bool]], shared: set[int]) -> str:
    """Join the blocks of the main text, given the positions of template blocks.

    With an article element: its blocks, but for template blocks made of links alone.
    Without one: all blocks that are neither template nor in an element that never holds
    article text; if the comparison leaves nothing, the page is a copy and keeps them.
    """
    article = [t for i, (t, place, links) in enumerate(blocks) if place == ARTICLE and not (links and i in shared)]
    if article:
        return "\n".join(article)
    rest = [(i, t) for i, (t, place, _) in enumerate(blocks) if place == OPEN]
    return "\n".join([t for i, t in rest if i not in shared] or [t for _, t in rest])


def _line_hashes(texts: list[bytes | None]) -> list[list[list[int]]]:
    digest = lambda t: int.from_bytes(hashlib.blake2b(t.encode(), digest_size=8).digest(), "little", signed=True)
    return [[[digest(text) for text, _, _ in text_blocks(html)] for html in texts]]


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        key, lines, *others = batch.columns
        found = []
        for own, *rest in zip(lines.to_pylist(), *[o.to_pylist() for o in others]):
            found.append(sorted({i for other in rest if other for i in common_lines(own, other)}))
        yield pa.RecordBatch.from_arrays([key, pa.array(found, pa.list_(pa.int64()))], ["_key", "_shared"])


def _extract() -> Callable:
    return lambda pages, shared: [[main_text(text_blocks(h), set(s or ())) for h, s in zip(pages, shared)]]


def extract_main_text(pages: DataFrame, url_col: str = "url", html_col: str = "html",
                      text_col: str = "text") -> DataFrame:
    """Add ``text_col``: the main text of each page, its blocks joined by line ends.

    Character references are decoded and white space inside a block becomes one space.
    Null and empty pages give an empty text.  Pages without a URL, or alone on their host,
    have no neighbour and are judged by markup alone.  Rows with the same URL and HTML
    count as one page.  A column of that name is replaced, all others pass unchanged.
    """
    url = F.lower(F.col(url_col))
    key = F.struct(F.xxhash64(url_col, html_col), F.xxhash64(F.lit(1), url_col, html_col)).cast("struct<a:long,b:long>")
    source = pages.select(
        key.alias("_key"), F.regexp_extract(url, r"^[a-z]+://([^/?#]*)", 1).alias("_host"),
        F.regexp_extract(url, r"^[a-z]+://[^/?#]*([^?#]*)", 1).alias("_path"), F.col(html_col).alias("_html"))
    lines = add_columns(source.where("_host <> ''"), "_html", [StructField("_lines", ArrayType(LongType()))],
                        lambda: _line_hashes).drop("_html")
    # Neighbours have adjacent numbers, so a host with a great many pages needs no group.
    numbered = number_rows(lines.dropDuplicates(["_key"]), ["_host", "_path", "_key"], name="_n")

    def neighbour(step: int) -> DataFrame:
        return numbered.select(F.col("_host").alias(f"_host{step}"), (F.col("_n") + step).alias("_n"),
                               F.col("_lines").alias(f"_lines{step}"))

    both = numbered.join(neighbour(1), "_n", "left").join(neighbour(-1), "_n", "left")
    shared = both.select("_key", "_lines", *[
        F.when(F.col(f"_host{step}") == F.col("_host"), F.col(f"_lines{step}")).alias(f"_near{step}")
        for step in (1, -1)]).mapInArrow(_shared, "_key struct<a:long,b:long>, _shared array<long>")
    joined = pages.withColumn("_key", key).join(shared, "_key", "left").drop("_key")
    return add_columns(joined, html_col, [StructField(text_col, StringType())], _extract,
                       also=["_shared"]).drop("_shared")
