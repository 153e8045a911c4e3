"""Main text of web pages by line-block distribution.

Markup is stripped so that each block of text becomes a line and each removed
element a gap of empty lines.  The lengths of the text lines are summed over a
sliding window: where the sum surges the main text begins, where it dives to
nothing it ends, and all text between stays.  Headings and whole sentences next
to it stay too.  On pages that mark their article, all of its text stays.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from kestrel.sources.files import read_table

#: Lines in a window; a gap of as many empty lines ends a run of text.
WINDOW = 3
#: Characters in a window that make a surge, on pages that don't mark their article.
SURGE = 80
#: Empty lines at most between the main run and a heading or sentence that belongs to it.
NEAR = 2 * WINDOW + 1
_SENTENCE_ENDS = tuple(".!?…:\"'”’»)。！？")
_HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
#: The rest of a tag: quotes count only after an equals sign, and nothing is matched twice, so broken markup costs no more than sound markup.
_ATTRIBUTES = r"(?:=\s*+(?:\"[^\"]*+\"|'[^']*+')|[^<>])*+"
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    rf"|<(script|style|noscript|template|svg|title|textarea|select|iframe)\b{_ATTRIBUTES}>.*?(?:</\1\s*>|\Z)"
    rf"|<(/?)([a-z][a-z0-9:-]*)({_ATTRIBUTES})>|<[!?][^<>]*>", re.S | re.I)
#: Elements that hold no main text.
_ASIDE_TAGS = {"nav", "header", "footer", "aside", "form", "menu", "dialog", "button"}
_ASIDE_NAMES = re.compile(
    r"(?:class|id|role)\s*=\s*[\"']?[^\"'>=]*(?<![a-z])(?<!has-)(?<!with-)(?<!no-)(?:ads?|advert\w*|banner|promo\w*|sponsor\w*|nav\w*|menu|sidebar|breadcrumbs?|cookies?|consent"
    r"|notices?|popup|modal|comments?|replies|disqus|share|social|related|newsletter|subscribe|footer|masthead|contentinfo|complementary)(?![a-z])", re.I)
_NAMES = re.compile(r"(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
#: Words that may stand beside an aside's name in one token, as in related-posts; others make it a topic, as in related-work.
_PARTS = set("container wrapper wrap box block bar button buttons link links list item items icon icons widget section area panel form slot unit post posts "
             "article articles stories content inner thread signup top bottom left right main site page entry js wp".split())
#: Readers' comments and cards of other articles are often marked as articles themselves.
_SIDE_ARTICLES = re.compile(r"(?:class|id)\s*=\s*[\"']?[^\"'>=]*(?<![a-z])(?:comments?|reply|replies|related|teaser|card|promo\w*|sponsor\w*)(?![a-z])", re.I)
#: Elements that hold the whole page, whatever their class says about its layout.
_WHOLE_PAGE = {"html", "body", "main", "article"}
_INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "input", "ins", "kbd", "label",
           "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}


def _is_aside(tag: str, attributes: str, inside: bool) -> bool:
    """Whether an element's names make it an aside; in the article and for sections, a whole token must do so."""
    if tag in _HEADINGS or not _ASIDE_NAMES.search(attributes):
        return False
    if not inside and tag != "section":
        return True
    for m in _NAMES.finditer(attributes):
        for token in (m[1] or m[2] or m[3] or "").split():
            others = [w for w in re.split("[-_]+", token.lower()) if not _ASIDE_NAMES.search(f"id={w}")]
            if len(others) <= token.count("-") + token.count("_") and all(w in _PARTS or w.isdigit() or not w for w in others):
                return True
    return False


def text_lines(html: str) -> tuple[list[str], set[int], bool]:
    """(lines, joining, marked): the page's blocks of text and the gaps between them.

    ``joining`` numbers the lines that are headings or whole sentences, not links.

    When the page marks its article, text outside of it becomes gaps.
    """
    closing = {m.lower() for m in re.findall(r"</([a-z][a-z0-9:-]*)", html, re.I)}
    articles = {m[1].lower() for m in re.finditer(r"<(article|main)\b([^<>]*)", html, re.I) if not _SIDE_ARTICLES.search(m[2])}
    main = next((t for t in ("article", "main") if t in articles), None)
    lines, text, at = [], [], 0
    aside, depth, inside, begun = None, 0, 0, False
    joining, in_link, linked = set(), False, 0

    def end_line(heading: bool = False) -> None:
        nonlocal linked
        line = " ".join(unescape("".join(text)).split())
        if 2 * linked < len(line) and (heading or line.endswith(_SENTENCE_ENDS)):
            joining.add(len(lines))
        lines.append(line)
        text.clear()
        linked = 0

    for m in _MARKUP.finditer(html):
        if aside is None and (inside or main is None):
            text.append(html[at:m.start()])
            linked += in_link * (m.start() - at)
        at = m.end()
        close, tag = m[2], (m[3] or "").lower()
        if not tag:  # a comment, a declaration or an element without text
            continue
        side_article = not close and tag in ("article", "main") and tag in closing and _SIDE_ARTICLES.search(m[4])
        if aside and tag == main and not (close or begun or side_article):
            aside = None  # what looked like an aside holds the article
        if aside:
            depth += (tag == aside) * (-1 if close else 1)
            if depth == 0:
                aside = None
            continue
        if tag == main and not side_article:
            end_line()
            inside, begun = max(0, inside + (-1 if close else 1)), True
        elif side_article or not close and tag not in _VOID and tag in closing and (
                tag in _ASIDE_TAGS and not inside or tag in _ASIDE_TAGS - {"header"}
                or tag not in _WHOLE_PAGE and _is_aside(tag, m[4], inside > 0)):
            end_line()
            lines += [""] * WINDOW
            aside, depth = tag, 1
        elif tag == "br":
            text.append(" ")
        elif tag == "a":
            in_link = not close
        elif tag not in _INLINE:
            end_line(bool(close) and tag in _HEADINGS)
    if aside is None and (inside or main is None):
        text.append(html[at:])
    end_line()
    return lines, joining, main is not None


def main_text(html: str | None) -> str:
    """The main text, one line per block."""
    lines, joining, marked = text_lines(html or "")
    lengths = np.array([0] * WINDOW + [len(x) for x in lines] + [0] * WINDOW)
    sums = np.convolve(lengths, np.ones(WINDOW, dtype=np.int64), "valid")  # sums[i]: the window that begins at line i - WINDOW
    surges = np.flatnonzero(sums >= (1 if marked else min(SURGE, max(1, sums.max()))))
    if not len(surges):
        return ""
    quiet = np.flatnonzero(sums == 0)
    begin = quiet[np.searchsorted(quiet, surges[0]) - 1]
    end = quiet[np.searchsorted(quiet, surges[-1])]
    filled = [i for i, x in enumerate(lines) if x]
    first, last = bisect_left(filled, begin), bisect_left(filled, end) - 1
    while first > 0 and filled[first - 1] in joining and filled[first] - filled[first - 1] <= NEAR + 1:
        first -= 1
    while last + 1 < len(filled) and filled[last + 1] in joining and filled[last + 1] - filled[last] <= NEAR + 1:
        last += 1
    return "\n".join(lines[i] for i in filled[first:last + 1])


def extract_text(pages: DataFrame) -> DataFrame:
    """One row per page: page_id, url, text, n_chars.

    A null or empty page, or one without text, has an empty text.  Repeated rows
    are extracted each; other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(h.as_py()) for h in batch.column(2)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())],
                names=["page_id", "url", "text", "n_chars"])

    return pages.select("page_id", "url", "html").mapInArrow(run, "page_id long, url string, text string, n_chars long")


def run_extract_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every page of the pages table."""
    return extract_text(read_table(spark, base_dir, "pages"))
