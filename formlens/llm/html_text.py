"""Main text extraction for web pages, based on per-line text density.

Stripping the markup leaves one line per block, with blank lines at layout boundaries. Text density is measured with
a sliding window over these lines. It rises where the article starts and drops where it ends; that span is extracted.

Tags and class names are heuristics that adjust the density. They zero the weight of boilerplate and separate a complete
article from its neighbours, but are overridden when an element clearly contains the main content.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape
from itertools import accumulate, groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, length, lit, make_valid_utf8

from formlens.runtime import spread

WINDOW_LINES = 3

# Minimum characters for a window to count as dense. If no window qualifies, the page's densest window is used.
DENSITY_THRESHOLD_CHARS = 120

# Minimum length for a line to count as a paragraph rather than a byline or caption.
PARAGRAPH_CHARS = 60

# Weight multiplier for text inside a semantic content tag (<article> or <main>).
CONTENT_HINT_WEIGHT = 2

# Confidence that an element is boilerplate, based on its tag, class, id and role.
UNMARKED, DOUBTFUL, CLEAR = range(3)

# HTML tags grouped by role.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = frozenset("iframe noscript script style textarea title".split())
NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
FORMATTING_TAGS = frozenset("b big code em font i s small strong u".split())
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADING_TAGS | {"blockquote", "p", "pre"}
CONTENT_TAGS = frozenset({"article", "main"})
LAYOUT_TAGS = frozenset({"center", "div", "form", "td"})
BLOCK_TAGS = (
    PROSE_TAGS
    | BOILERPLATE_TAGS
    | CONTENT_TAGS
    | LAYOUT_TAGS
    | frozenset(
        "address body br caption dd details dl dt fieldset figcaption figure hgroup hr li ol section summary table th tr "
        "ul".split()
    )
)

# Elements with an optional end tag, mapped to the start tags that implicitly close them.
IMPLICITLY_CLOSED_BY = {
    "p": BLOCK_TAGS - {"br"},
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th", "tr"},
}

# Keywords in a class, id or role that indicate boilerplate.
BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement advertising alert banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies copyright dialog footer header masthead menu modal nav navbar navigation "
    "newsletter notice pagination popup promo related replies share sidebar social sponsor sponsored subscribe".split()
)

# Words that don't weaken a keyword match in the same name: "share-links" is boilerplate, "share-prices" may not be.
NEUTRAL_WORDS = frozenset(
    "area bar block bottom box button buttons container icons inner item left link links list main media outer page "
    "panel posts primary reader right section site slot thread top unit user widget wrap wrapper".split()
)

# Class names that describe an element's state or topic rather than its role, e.g. "has-sidebar" or "tag-social".
DESCRIPTIVE_NAME = re.compile(r"(?<!\S)(?:category|has|no|tag|with)[-_]\S*")
HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

# Matches a comment, declaration or tag, any of which may be truncated at the end of the page.
MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?""",
    re.DOTALL,
)
ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
RAW_TEXT_END = {
    tag: re.compile(rf"</{tag}\b|\Z", re.IGNORECASE) for tag in RAW_TEXT_TAGS
}

# Truncate numeric references to eight digits: longer ones are invalid anyway, and thousands of digits break int().
NUMERIC_CHAR_REFERENCE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


# --- HTML parsing ---


@dataclass(eq=False)
class _Element:
    """An HTML element spanning blocks ``[first, stop)``, with its text statistics and classification."""

    tag: str
    parent: _Element | None = None
    classes: str = ""
    mark: int = UNMARKED
    block: str = ""
    is_unseen: bool = False
    is_link: bool = False
    in_article: bool = False
    is_declared: bool = False
    first: int = 0
    stop: int = 0
    n_chars: int = 0
    n_paragraphs: int = 0
    has_headline: bool = False
    has_content_tag: bool = False
    has_story: bool = False
    is_story: bool = False
    in_story: bool = False
    furniture: str = ""


@dataclass(frozen=True)
class _Block:
    text: str
    element: _Element
    is_links: bool


def _classify_attributes(attributes: dict[str, str]) -> int:
    confidence = UNMARKED
    for name in DESCRIPTIVE_NAME.sub(
        "", " ".join(attributes.get(key, "") for key in ("class", "id", "role"))
    ).split():
        words = set(map(str.lower, re.findall(r"[A-Z]?[a-z]+|[A-Z]+", name)))
        if words & BOILERPLATE_WORDS:
            confidence = max(
                confidence,
                CLEAR if words - BOILERPLATE_WORDS <= NEUTRAL_WORDS else DOUBTFUL,
            )
    return confidence


def _create_child_element(
    parent: _Element, tag: str, attribute_text: str, first: int
) -> _Element:
    attributes = {
        name.lower(): value.strip("\"'")
        for name, value in ATTRIBUTE.findall(attribute_text)
    }
    child = _Element(tag, parent, attributes.get("class", ""), first=first)
    child.block = tag if tag in BLOCK_TAGS else parent.block
    child.is_link = parent.is_link or tag == "a" and "href" in attributes
    child.is_unseen = parent.is_unseen or tag in NON_TEXT_TAGS
    child.in_article, child.is_declared = (
        parent.in_article or tag == "article",
        parent.is_declared or tag in CONTENT_TAGS,
    )
    if attributes.keys() - {"href"} and tag not in ("html", "body", "main"):
        child.mark = (
            UNMARKED if tag in HEADING_TAGS else _classify_attributes(attributes)
        )
        child.is_unseen |= "hidden" in attributes or bool(
            HIDDEN_STYLE.search(attributes.get("style", ""))
        )
        child.is_unseen |= child.mark == CLEAR and tag in ("a", "span")
    # A nested <article> is a comment or teaser, so treat it as boilerplate.
    if tag in BOILERPLATE_TAGS or tag == "article" and parent.in_article:
        child.mark = CLEAR
    return child


class _BlockParser:
    """Parses HTML into text blocks and their enclosing elements (in post-order). Tolerates malformed nesting."""

    def __init__(self):
        self._blocks: list[_Block] = []
        self._closed: list[_Element] = []
        self._open = [_Element("")]
        self._n_open = Counter()
        self._pieces, self._link_chars = [], 0

    def read(self, html: str) -> tuple[list[_Block], list[_Element]]:
        position = 0
        while match := MARKUP.search(html, position):
            self._add_text(html[position : match.start()])
            position = match.end()
            tag = (match[2] or "").lower()
            if match[1]:
                self._end(tag)
            elif tag in RAW_TEXT_TAGS and not match[3].endswith("/"):
                position = RAW_TEXT_END[tag].search(html, position).start()
            elif tag:
                self._start(tag, match[3])
        self._add_text(html[position:])
        self._end_block()
        while len(self._open) > 1:
            self._close()
        return self._blocks, self._closed

    def _start(self, tag: str, attribute_text: str) -> None:
        if tag in IMPLICITLY_CLOSED_BY.get(self._open[-1].block, ()):
            self._end(self._open[-1].block)
        if tag in BLOCK_TAGS:
            self._end_block()
        if tag not in VOID_TAGS and not attribute_text.endswith("/"):
            self._open.append(
                _create_child_element(
                    self._open[-1], tag, attribute_text, len(self._blocks)
                )
            )
            self._n_open[tag] += 1

    def _end(self, tag: str) -> None:
        # A formatting end tag must not close a block that was opened after its start tag.
        while self._n_open[tag] and not (
            tag in FORMATTING_TAGS and self._open[-1].tag in BLOCK_TAGS
        ):
            if self._open[-1].tag in BLOCK_TAGS:
                self._end_block()
            if self._close().tag == tag:
                break

    def _close(self) -> _Element:
        element = self._open.pop()
        self._n_open[element.tag] -= 1
        element.stop = len(self._blocks)
        if element.stop > element.first:
            self._closed.append(element)
        return element

    def _add_text(self, text: str) -> None:
        element = self._open[-1]
        if text and not element.is_unseen:
            self._pieces.append(unescape(NUMERIC_CHAR_REFERENCE.sub(r"&#\1", text)))
            self._link_chars += element.is_link and len(self._pieces[-1].strip())

    def _end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            element = self._open[-1]
            self._blocks.append(
                _Block(
                    text,
                    element,
                    2 * self._link_chars > len(text) and element.block != "h1",
                )
            )
        self._pieces, self._link_chars = [], 0


# --- Layout analysis ---


@dataclass(frozen=True)
class Line:
    """A block's text or a blank separator. ``weight`` is its contribution to a window's text density."""

    text: str = ""
    weight: int = 0
    is_headline: bool = False


class _LayoutAnalyzer:
    """Classifies a page's elements and converts its blocks to weighted lines.

    A "story" is an article container: a semantic content tag, or the smallest container with a headline and its body.
    """

    def __init__(self, blocks: list[_Block], elements: list[_Element], window: int):
        self._blocks = blocks
        self._window = window
        self._blanks_before = [0] * (len(blocks) + 1)
        heading_counts = Counter(
            block.element.block
            for block in blocks
            if block.element.block in HEADING_TAGS
        )
        top_heading = min(heading_counts, default="h1")
        self._headline_tag = top_heading if heading_counts[top_heading] == 1 else "h1"
        self._is_titled = self._headline_tag in heading_counts

        text_blocks = [block for block in blocks if not block.is_links]
        self._n_chars = sum(len(block.text) for block in text_blocks)
        for block in text_blocks:
            block.element.n_chars += len(block.text)
            block.element.n_paragraphs += (
                len(block.text) >= PARAGRAPH_CHARS
                and block.element.block not in HEADING_TAGS
            )
            block.element.has_headline |= block.element.block == self._headline_tag
        self._n_alike = Counter(
            (element.parent, element.tag, element.classes)
            for element in elements
            if element.classes
        )
        for element in elements:
            self._judge(element)
        for element in reversed(elements):
            self._place(element)

    def _n_signs_of_content(self, element: _Element) -> int:
        return (
            element.has_headline
            + element.has_content_tag
            + (2 * element.n_chars > self._n_chars)
        )

    def _judge(self, element: _Element) -> None:
        """Detect whether an element is boilerplate or an article container, and propagate its stats to its parent."""
        parent = element.parent
        has_multiple_blocks = element.stop - element.first > 1
        element.has_content_tag |= element.tag in CONTENT_TAGS
        is_body_text = (
            element.n_paragraphs
            or element.is_declared
            and element.tag not in LAYOUT_TAGS
        )
        if self._n_signs_of_content(element) < element.mark and not (
            element.mark == DOUBTFUL and is_body_text
        ):
            element.furniture = element.tag
        elif element.tag in CONTENT_TAGS:
            element.is_story = True
        elif (
            element.tag in LAYOUT_TAGS
            and element.has_headline
            and not (element.in_article or element.has_story)
        ):
            has_body = (
                element.n_paragraphs > 1
                or has_multiple_blocks
                and 2 * element.n_chars > self._n_chars
            )
            element.is_story = (
                has_body and self._n_alike[parent, element.tag, element.classes] < 2
            )
        if not element.furniture:
            parent.n_chars += element.n_chars
            parent.n_paragraphs += element.n_paragraphs
            parent.has_content_tag |= element.has_content_tag
            parent.has_story |= element.has_story or element.is_story
        parent.has_headline |= element.has_headline and (
            element.is_declared or not element.furniture
        )

    def _place(self, element: _Element) -> None:
        """Pad an element with blank lines: a full window to isolate it, or one line for a plain layout container."""
        parent = element.parent
        n_signals = self._n_signs_of_content(element)
        is_article_heading = element.tag in HEADING_TAGS and (
            element.has_headline or parent.furniture == "header"
        )
        element.furniture = (
            ""
            if is_article_heading and element.is_declared
            else parent.furniture or element.furniture
        )
        element.in_story = parent.in_story or element.is_story and not element.furniture
        if element.furniture:
            return
        is_likely_boilerplate = element.mark == CLEAR and not element.has_headline
        is_likely_boilerplate |= element.mark == DOUBTFUL and not (
            n_signals or element.in_story
        )
        is_container = (
            element.tag in LAYOUT_TAGS
            and element.stop - element.first > 1
            and not element.in_story
        )
        pad_before = pad_after = (
            self._window
            if element.is_story or is_likely_boilerplate
            else int(is_container)
        )
        # Don't separate a content tag holding most of the page's text from the headline that precedes it.
        if (
            self._is_titled
            and n_signals == 2
            and not (element.has_headline or is_likely_boilerplate)
        ):
            pad_before = 0
        self._blanks_before[element.first] += pad_before
        self._blanks_before[element.stop] += pad_after

    def _is_furniture(self, place: int) -> bool:
        """Return whether a block is boilerplate. Link-heavy blocks outside prose tags count as navigation."""
        block = self._blocks[place]
        return (
            bool(block.element.furniture)
            or block.is_links
            and block.element.block not in PROSE_TAGS
        )

    def _is_inset(self, first: int, stop: int) -> bool:
        """Return whether these blocks are embedded in an article or between paragraphs of the same container."""
        neighbours = (
            self._blocks[max(first - 1, 0) : first] + self._blocks[stop : stop + 1]
        )
        is_between_prose = (
            sum(block.element.block in PROSE_TAGS for block in neighbours) == 2
        )
        is_in_article = all(
            block.element.in_story for block in self._blocks[first:stop]
        )
        return (
            is_in_article
            or is_between_prose
            and not any(self._blanks_before[first : stop + 1])
        )

    def _line(self, block: _Block) -> Line:
        element = block.element
        weight = 0 if block.is_links and not element.in_story else len(block.text)
        is_headline = element.block == self._headline_tag
        # Boost the <h1> of an <article> so that even a short article meets the density threshold.
        if element.block == "h1" and element.in_article:
            weight = max(weight, DENSITY_THRESHOLD_CHARS)
        return Line(
            block.text,
            weight * (CONTENT_HINT_WEIGHT if element.is_declared else 1),
            is_headline,
        )

    def lines(self) -> Iterator[Line]:
        """Yield weighted lines. Embedded boilerplate is dropped; other boilerplate gets zero weight and padding."""
        for is_boilerplate, group in groupby(
            range(len(self._blocks)), self._is_furniture
        ):
            indices = list(group)
            is_separator = is_boilerplate and not self._is_inset(
                indices[0], indices[-1] + 1
            )
            yield from [Line()] * (self._window * is_separator)
            for index in indices:
                yield from [Line()] * min(self._blanks_before[index], self._window)
                if is_separator:
                    yield Line(self._blocks[index].text)
                elif not is_boilerplate:
                    yield self._line(self._blocks[index])


def strip_markup(html: str, window: int = WINDOW_LINES) -> list[Line]:
    """Convert HTML to weighted lines, separating unrelated sections by at least ``window`` zero-weight lines."""
    return list(_LayoutAnalyzer(*_BlockParser().read(html), window).lines())


# --- Article extraction ---


def surges_and_dives(
    weights: list[int], window: int, surge: int
) -> Iterator[tuple[int, int]]:
    """Yield the (start, stop) line range of each run of non-empty windows that reaches the density threshold.

    The threshold is ``surge``, capped at the largest window sum.
    """
    prefix_sums = list(accumulate([0, *weights, *[0] * window]))
    window_sums = [
        prefix_sums[start + window] - prefix_sums[start]
        for start in range(len(weights))
    ]
    surge = min(surge, max(window_sums, default=0))
    for has_text, group in groupby(
        range(len(window_sums)), key=lambda start: window_sums[start] > 0
    ):
        starts = list(group)
        if has_text and max(window_sums[start] for start in starts) >= surge:
            yield next(start for start in starts if weights[start]), starts[-1] + 1


def extract_article_text(
    html: str, window: int = WINDOW_LINES, surge: int = DENSITY_THRESHOLD_CHARS
) -> str:
    """Return the text of the dense span with the highest body weight, preferring spans that contain a headline."""

    def score_span(span: list[Line]) -> tuple[bool, int]:
        return any(line.is_headline for line in span), sum(
            line.weight for line in span if not line.is_headline
        )

    lines = strip_markup(html, window)
    spans = [
        lines[start:stop]
        for start, stop in surges_and_dives(
            [line.weight for line in lines], window, surge
        )
    ]
    return "\n".join(
        line.text for line in max(spans, key=score_span, default=()) if line.text
    )


def extract_main_text(
    pages_df: DataFrame,
    window: int = WINDOW_LINES,
    surge: int = DENSITY_THRESHOLD_CHARS,
) -> DataFrame:
    """Extract the main text from each row of ``pages_df`` (page_id, url, html) without a shuffle.

    Returns page_id, url, text and n_chars. Character references are decoded, whitespace within a block is collapsed,
    and blocks are joined with newlines in document order. Null, empty or text-free HTML yields an empty string,
    truncated HTML yields the text up to the cut, and long pages are parsed in full. Duplicate rows and null ids or
    URLs are preserved. Empty input returns an empty DataFrame.
    """

    @arrow_udf("string")
    def extract_text(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            [extract_article_text(html.as_py(), window, surge) for html in html_batch],
            pa.string(),
        )

    html_col = make_valid_utf8(coalesce("html", lit("")))
    texts_df = pages_df.select("page_id", "url", extract_text(html_col).alias("text"))
    return texts_df.withColumn("n_chars", length("text").cast("long"))


# --- Job entry point ---


def page_texts(spark: SparkSession, data: str, output: str | None = None) -> DataFrame:
    """Extract the main text of every page, optionally writing the result to ``output`` as Parquet."""
    pages_df = spread(spark.read.parquet(f"{data}/pages.parquet"))
    texts_df = extract_main_text(pages_df)
    if output is None:
        return texts_df
    texts_df.write.parquet(output)
    return spark.read.parquet(output)
