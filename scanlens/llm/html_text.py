"""Main text of web pages by line-block distribution.

A page is cut into lines at its block-level tags.  Parts that never belong to an
article, such as menus or forms, are taken out; they leave empty lines behind unless
they stand in the middle of a text, as adverts do.  The length of the text
is summed over a sliding window of lines; links weigh against a line, and lines the
page marks as article weigh somewhat more.  The article starts where the sums surge, ends
where they dive, and everything between the two points is kept.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scanlens.llm.tables import read_table

#: Lines in a window.
WINDOW = 3
#: Another stretch of lines also counts as article if its highest sum reaches this
#: share of the highest on the page.
SHARE = 1 / 3
#: Weight of a character inside an element that the page marks as article.
MARKED = 3

# Elements that never hold an article's text, with all they contain.
_DROPPED = "script|style|noscript|template|svg|iframe|object|head|nav|header|footer|aside|form|button|select|textarea|dialog|menu"
# Names that pages give to such parts in class, id or role.
_SIDE = re.compile(
    r"(?<![a-z])(?:ads?|advert\w*|banner|sponsor\w*|promo\w*|cookies?|consent|notice|popup|modal|newsletter|subscribe|sidebar|menu|nav\w*|breadcrumbs?|"
    r"header|footer|comments?|replies|respond|related|share|sharing|social|widget|login|signup|search)(?![a-z])",
    re.I,
)
# Words that such names also hold.  Inside an article, a name with any other word, as in
# entry-header or related-work, says nothing against a part.
_PLAIN = re.compile(r"\d+|(?:list|box|area|wrap\w*|container|slot|unit|block|section|posts?|items?|links?|buttons?|bar|form|inline|top|bottom|left|right|in|the|[a-z])(?![a-z])", re.I)
_WORD = re.compile(r"[a-z]+|\d+", re.I)
_BLOCKS = "address article blockquote body br center dd details div dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 hr html li main ol p pre section summary table tbody td tfoot th thead tr ul"
_BLOCK = frozenset(_BLOCKS.split())
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
_RAW = frozenset(("script", "style", "textarea", "title", "noscript", "iframe"))
_DROP = frozenset(_DROPPED.split("|"))
#: Elements of running text; a link that fills one is still text.
_PROSE = frozenset("p h1 h2 h3 h4 h5 h6 blockquote figcaption pre".split())
# Quotes count only after an equals sign, and outside them no tag holds a "<".  The
# possessive repeats never go back, so broken tags cost no more than whole ones.
_TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^<>]*+>|"
    r"""<(/?)([a-zA-Z][^\s/<>]*+)((?:[^<>=]++|=\s*+(?:"[^"]*+"|'[^']*+'|[^\s<>"'][^\s<>]*+)?+)*+)>""",
    re.S,
)
_NAMES = re.compile(r"""(?:^|\s)(?:class|id|role)\s*+=\s*+("[^"]*+"|'[^']*+'|[^\s>]++)""", re.I)
_SPACE = re.compile(r"\s+")


def _is_side(named: str, in_article: bool) -> bool:
    """Whether an element's names tell that it is no part of an article."""
    if not _SIDE.search(named):
        return False
    return not in_article or all(_SIDE.fullmatch(word) or _PLAIN.fullmatch(word) for word in _WORD.findall(named))


def lines_of(page: str) -> list[tuple[str, int, bool]]:
    """Lines as (text, characters inside links, inside an article).  ``WINDOW`` empty
    lines are left at the borders of an article, and where hidden parts begin or end
    the text of the element they stand in."""
    lines, held, linked, at = [], [], 0, 0
    # Open elements: name, whether it hides its text, its first line, and the lines
    # before which hidden parts stand in it.
    stack: list[tuple[str, bool, int, list[int]]] = []
    gaps: set[int] = set()  # lines with empty ones before them
    hidden, links, articles, prose = 0, 0, 0, 0
    opened: Counter[str] = Counter()

    def end_line() -> None:
        nonlocal held, linked
        text = _SPACE.sub(" ", html.unescape("".join(held))).strip()
        if text:
            lines.append((text, linked, articles > 0))
        held, linked = [], 0

    def gap() -> None:
        end_line()
        gaps.add(len(lines))

    def close(count: int) -> None:
        nonlocal hidden, links, articles, prose
        for _ in range(count):
            name, hides, first, parts = stack.pop()
            if parts:
                end = len(lines) + bool("".join(held).strip())
                # An element of one line, or none, is itself a line of the one around it.
                if end - first > 1:
                    gaps.update(part for part in parts if part in (first, end))
                elif stack:
                    stack[-1][3].extend(parts)
            hidden -= hides
            links -= name == "a"
            prose -= name in _PROSE
            opened[name] -= 1
            if name in ("article", "main"):
                end_line()
                articles -= 1
                if not articles:
                    gap()

    while at < len(page):
        tag = _TAG.search(page, at)
        text = page[at : tag.start() if tag else len(page)]
        if not hidden and text:
            held.append(text)
            linked += len(text.strip()) if links and not prose else 0
        if not tag:
            break
        at = tag.end()
        closing, name = tag[1], (tag[2] or "").lower()
        if not name:
            continue
        if name in _BLOCK or name in _DROP:
            end_line()
        if closing:
            if opened[name]:
                close(next(i for i, (open_, *_) in enumerate(reversed(stack), 1) if open_ == name))
        elif name not in _VOID and not tag[3].endswith("/"):
            named = " ".join(_NAMES.findall(tag[3])) if tag[3] else ""
            article = name in ("article", "main", "body", "html")
            hides = name in _DROP and not (name == "header" and articles) or bool(named and not article and _is_side(named, articles > 0))
            if not articles and name in ("article", "main"):
                gap()
            elif not articles and hides:
                end_line()
                if stack:
                    stack[-1][3].append(len(lines))
            stack.append((name, hides, len(lines), []))
            hidden += hides
            links += name == "a"
            prose += name in _PROSE
            opened[name] += 1
            articles += name in ("article", "main")
            if name in _RAW:
                end = re.compile(rf"</{re.escape(name)}\s*+>", re.I).search(page, at)
                at = end.start() if end else len(page)
    end_line()
    close(len(stack))
    empty = [("", 0, False)] * WINDOW
    return [line for i, text in enumerate(lines) for line in (*(empty if i in gaps else ()), text)]


def main_text(page: str) -> str:
    """The article of a page, its blocks joined by one space; empty if there is none."""
    lines = lines_of(page)
    weights = [MARKED * len(text) if inside else max(0, len(text) - 2 * linked) for text, linked, inside in lines]
    sums = [sum(weights[i : i + WINDOW]) for i in range(len(weights))]
    level, kept, at = SHARE * max(sums, default=0), [], 0
    while at < len(lines):
        surge = at
        while at < len(lines) and sums[at]:
            at += 1
        if surge < at and max(sums[surge:at]) >= level:
            weighty = [i for i in range(surge, at) if weights[i]]
            kept += [text for text, _, _ in lines[weighty[0] : weighty[-1] + 1] if text]
        at += 1
    return " ".join(kept)


def _extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [main_text(page.as_py() or "") for page in batch.column("html")]
        rest = batch.drop_columns(["html"])
        yield pa.RecordBatch.from_arrays([*rest.columns, pa.array(texts, pa.string())], [*rest.schema.names, "text"])


def extract_text(pages: DataFrame) -> DataFrame:
    """Replace ``html`` by ``text``, the page's main text; other columns stay."""
    rest = [pages[c] for c in pages.columns if c not in ("html", "text")]
    shape = pages.select(*rest, F.lit("").alias("text")).schema
    return pages.select(*rest, "html").mapInArrow(_extract, shape)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    texts = extract_text(read_table(spark, folder, "pages").select("page_id", "url", "html"))
    return texts.withColumn("n_chars", F.char_length("text").cast("bigint"))
