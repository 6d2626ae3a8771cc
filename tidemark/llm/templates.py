"""Main text of web pages, found through the template that the pages of a host share.

Each container with the text that stands directly in it is one token of its
page. Tokens with the same occurrence vector over the pages of a host form an
equivalence class, and classes that at least half of the pages hold are the
host's template. A class is judged by counts that all its members share, so
every token can be judged alone and vectors are never gathered. All text that
the template leaves, in whatever slots, is the article, in page order.

Names such as "sidebar" hint at boilerplate. They don't count for elements
that hold most of the text of the host's pages, such as a layout's wrapper.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.stored import stored

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|svg|iframe|textarea|select)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*)((?:[^\"'>]|\"[^\"]*\"|'[^']*')*+)>"
    r"|<(/?)([a-z][a-z0-9:-]*)([^>]*)>"
    r"|<[!?][^>]*>",
    re.IGNORECASE | re.DOTALL,
)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
#: Elements that run inside a line of text and don't end a block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark q rp rt ruby s samp small"
    " span strike strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base col embed hr link meta param source track".split())
#: Elements whose own text is held against that of other pages as a whole.
CONTAINERS = frozenset("html body main article section div td header footer nav aside form ul ol dl table".split())
#: Elements that never belong to an article, and words that hint at others as such in their class, id or role.
OUTSIDE = frozenset("head nav footer aside button dialog menu".split())
OUTSIDE_NAMES = frozenset(
    "ad ads advert adverts advertisement banner banners sponsor sponsored promo promotion sidebar menu nav navbar navigation"
    " breadcrumb breadcrumbs notice notices cookie cookies consent popup modal newsletter subscribe signup share sharing social"
    " related recommended comment comments reply replies disqus footer header masthead complementary contentinfo search login"
    " toolbar widget pagination pager".split()
)
CLOSES_PARAGRAPH = frozenset(
    "address article aside blockquote div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section"
    " table ul".split()
)
SAME_KIND = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
SCOPES = frozenset("ul ol dl table body html article section div main".split())
#: Pages that must share a text before it can be part of a template.
LEAST_PAGES = 3
#: One in so many of a host's pages must have an element for it to be known as a wrapper.
RARE = 100
WRAPPER, FIXED, HINTED = 0, 1, 2


def blocks(page: str) -> Iterator[tuple[tuple[str, ...], int, str]]:
    """Every block of text with its path and the number of the container in which it stands."""
    path: list[str] = []
    tags: list[tuple[str, int]] = []  # open elements and the number of the innermost container
    line: list[str] = []
    opened = 0

    def close(count: int) -> None:
        del tags[count:], path[count:]

    def flush() -> Iterator[tuple[tuple[str, ...], int, str]]:
        text = " ".join(html.unescape("".join(line)).split())
        line.clear()
        if text:
            yield tuple(path), tags[-1][1] if tags else 0, text

    at = 0
    for found in MARKUP.finditer(page):
        line.append(page[at : found.start()])
        at = found.end()
        tag = (found[3] or found[6] or "").lower()
        if not tag or tag in INLINE:
            if tag == "br":
                line.append(" ")
            continue
        yield from flush()
        if found[2] or found[5]:
            depth = next((k for k in range(len(tags) - 1, -1, -1) if tags[k][0] == tag), None)
            if depth is not None:
                close(depth)
            continue
        if tag in CLOSES_PARAGRAPH and tags and tags[-1][0] == "p":
            close(len(tags) - 1)
        for k in range(len(tags) - 1, -1, -1) if tag in SAME_KIND else ():
            if tags[k][0] in SAME_KIND[tag]:
                close(k)
                break
            if tags[k][0] in SCOPES:
                break
        if tag in VOID:
            continue
        names = " ".join("".join(m) for m in NAMES.findall(found[4] or found[7] or ""))
        opened += 1
        tags.append((tag, opened if tag in CONTAINERS or not tags else tags[-1][1]))
        path.append(f"{tag}.{names}" if names else tag)
    line.append(page[at:])
    yield from flush()


def _token(*parts: str) -> int:
    """A signed 64-bit hash."""
    return xxhash.xxh64_intdigest("\0".join(parts)) - (1 << 63)


def hints(path: tuple[str, ...]) -> tuple[bool, tuple[int, ...]]:
    """Whether an element is outside any article by its tags, and the tokens of those on its path that names hint at."""
    tags = [step.partition(".")[0] for step in path]
    never, found = False, []
    for depth, (tag, step) in enumerate(zip(tags, path)):
        inner = not {"article", "main"}.isdisjoint(tags[:depth])
        never |= tag in OUTSIDE or tag == "header" and not inner
        words = {w.lower() for w in WORDS.findall(step.partition(".")[2])} - ({"header"} if inner else set())
        if tag == "form" or tag not in ("html", "body", "main", "article") and not OUTSIDE_NAMES.isdisjoint(words):
            found.append(_token(*(re.sub(r"\d+", "0", s) for s in path[: depth + 1])))  # numbers often differ by page
    return never, tuple(found)


def _remembered_hints() -> Callable[[tuple[str, ...]], tuple[bool, tuple[int, ...]]]:
    """``hints`` with a memory of its own for each task; most paths of a site come again on every page."""
    return lru_cache(maxsize=50_000)(hints)


def _read(page: str, hints: Callable[[tuple[str, ...]], tuple[bool, tuple[int, ...]]]) -> list[tuple[str, int, bool, tuple[int, ...]]]:
    """A page's blocks: text, token of the container with all its own text, and the path's hints."""
    found = list(blocks(page))
    whole: dict[int, list[str]] = defaultdict(list)
    for _, number, text in found:
        whole[number].append(text)
    tokens = {number: _token(*texts) for number, texts in whole.items()}
    return [(text, tokens[number], *hints(path)) for path, number, text in found]


def _elements(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per host and token of a batch: the pages that hold it, its text there, and all text of those pages."""
    known_hints = _remembered_hints()
    for batch in batches:
        sums: dict[tuple, list[int]] = defaultdict(lambda: [0, 0, 0])
        for host, page in zip(*(c.to_pylist() for c in batch.columns)):
            sizes: dict[tuple[int, int], int] = defaultdict(int)
            for text, token, never, hinted in _read(page or "", known_hints):
                if never:
                    continue
                sizes[HINTED if hinted else FIXED, token] += len(text)
                for wrapper in hinted:
                    sizes[WRAPPER, wrapper] += len(text)
            total = sum(size for (kind, _), size in sizes.items() if kind != WRAPPER)
            sums[host, WRAPPER, 0][0] += 1  # counts the host's pages
            for (kind, token), size in sizes.items():
                for k, more in enumerate((1, size, total)):
                    sums[host, kind, token][k] += more
        rows = [(*key, *total) for key, total in sums.items()]
        yield pa.RecordBatch.from_pylist([dict(zip(ELEMENTS.names, row)) for row in rows], schema=ELEMENTS)


ELEMENTS = pa.schema([("host", pa.string()), ("kind", pa.int32())] + [(c, pa.int64()) for c in ("token", "pages", "size", "total")])


def host_templates(pages: DataFrame) -> DataFrame:
    """``(host, wrappers, fixed)``: tokens of elements that names don't exclude, and of the template's own text."""
    elements = pages.select("host", "html").mapInArrow(_elements, "host string, kind int, token long, pages long, size long, total long")
    whole = elements.groupBy("host", "kind", "token").agg(*[F.sum(c).alias(c) for c in ("pages", "size", "total")])
    counted = whole.where(f"kind = {WRAPPER} and token = 0").select("host", F.col("pages").alias("all_pages"))
    most = F.col("size") * 2 > F.col("total")
    wrapper = (F.col("kind") == WRAPPER) & (F.col("token") != 0) & most & (F.col("pages") * RARE >= F.col("all_pages"))
    # A text that fills most of its pages is an article with copies, unless its names hint otherwise.
    fixed = (F.col("pages") >= LEAST_PAGES) & (F.col("pages") * 2 >= F.col("all_pages"))
    fixed &= (F.col("kind") == HINTED) | (F.col("kind") == FIXED) & ~most
    # Both lists are short: few tokens can be on so large a share of the pages.
    told = whole.where((F.col("kind") == WRAPPER) | (F.col("pages") >= LEAST_PAGES)).join(counted, "host").where(wrapper | fixed)
    lists = [F.collect_set(F.when(c, F.col("token"))).alias(n) for c, n in ((wrapper, "wrappers"), (fixed, "fixed"))]
    return told.groupBy("host").agg(*lists)


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    known_hints = _remembered_hints()
    for batch in batches:
        texts = []
        for page, *known in zip(*(batch[c].to_pylist() for c in ("html", "wrappers", "fixed"))):
            wrappers, fixed = (set(tokens or ()) for tokens in known)
            found = [(text, token) for text, token, never, hinted in _read(page or "", known_hints) if not never and wrappers.issuperset(hinted)]
            own = [text for text, token in found if token not in fixed]
            texts.append("\n".join(own or [text for text, _ in found]))
        yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], pa.array(texts, pa.string())], ["page_id", "url", "text"])


def main_texts(pages: DataFrame) -> DataFrame:
    """``(page_id, url, text)``: the article of every row of ``pages``, one line for each of its blocks.

    Menus, headers, footers, sidebars, notices, adverts, forms, comments,
    scripts and styles are left out, character references are decoded, and
    white space within a block becomes one space. Text that a container
    repeats on most pages of a host goes too, unless nothing else is left.
    Null and empty pages give an empty text; rows without a host share one
    template.
    """
    host = F.lower(F.coalesce(F.regexp_extract("url", r"^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#]*)", 1), F.lit("")))
    hosted = pages.select("page_id", "url", "html", host.alias("host"))
    known = stored(host_templates(hosted), "templates")
    return hosted.join(known, "host", "left").select("page_id", "url", "html", "wrappers", "fixed").mapInArrow(
        _extract, pages.select("page_id", "url", F.lit("").alias("text")).schema
    )
