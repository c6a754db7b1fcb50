"""Extract the main text of web pages using the line-block distribution algorithm.

Stripping the markup produces one line per text block, with blank lines inserted at container boundaries. Text
lengths are summed over a sliding window of lines. The article starts where that sum rises above a threshold
(``surge``) and ends where it drops back to zero.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser
from itertools import accumulate, groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktally.llm.arrays import Batches, iter_chunks
from clicktally.llm.corpus import text_or_empty

# HTML tags grouped by their role in text extraction.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_PARAGRAPH_TAGS = set(
    "address blockquote caption dd details dl dt figcaption figure h1 h2 h3 h4 h5 h6 hgroup hr li ol p pre summary "
    "table tbody tfoot th thead tr ul".split()
)
_CONTAINER_TAGS = set(
    "article aside body center dialog div fieldset footer form header main menu nav section td".split()
)
_BOILERPLATE_TAGS = set(
    "aside audio button canvas dialog footer form header iframe menu nav noscript object script select style svg "
    "template textarea title video".split()
)
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}

# Words in a class, id or role that mark an element as boilerplate.
_BOILERPLATE_WORDS = set(
    "ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright dialog disqus footer gdpr header masthead menu modal "
    "nav navbar navigation newsletter notice pager pagination popup promo related replies reply share sharing sidebar "
    "signup social sponsor sponsored subscribe toolbar widget".split()
)
# Words that suppress a boilerplate match: "has-sidebar" or "tag-cookies" describes a layout or topic, not a role.
_MODIFIER_WORDS = set("category has layout no tag with without".split())
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Python's int conversion limit rejects decimal numbers with thousands of digits.
_OVERLONG_CHAR_REFERENCE = re.compile(r"&#[0-9]{100,};?")


@dataclass(eq=False)
class _Container:
    """An element containing text blocks, with its line range and a hash of the tags and classes on its DOM ``path``.

    ``marked`` is true for article and main elements. ``named`` is true for sections and elements with a class.
    """

    parent: _Container | None = None
    path: int = 0
    start: int = 0
    end: int = 0
    marked: bool = False
    named: bool = False

    def holds(self, other: _Container) -> bool:
        return self.start <= other.start and other.end <= self.end

    def unwrapped(self) -> _Container:
        """Return the nearest marked or multi-line container, treating any other as a paragraph of its parent."""
        container = self
        while (
            container.parent
            and not container.marked
            and container.end - container.start < 2
        ):
            container = container.parent
        return container


class _Element(NamedTuple):
    """An open element and its inherited state: container, block, boilerplate tag, and link/article/main flags."""

    box: _Container
    tag: str = ""
    block: str = ""
    furniture: str = ""
    link: bool = False
    article: bool = False
    main: bool = False


class Line(NamedTuple):
    """A block's text, its non-link character count, and its ``rank``: 2 in an ``article``, 1 in ``main``, else 0.

    ``part`` is the path hash of its container, if named, used to match single-paragraph sections with similar ones.
    """

    text: str
    length: int
    box: _Container
    rank: int
    is_headline: bool
    part: int | None


class _Segment(NamedTuple):
    """The lines between two zero-sum windows, with their peak window sum and the number of link lines skipped so far."""

    lines: list[Line]
    box: _Container
    size: int
    headline_size: int
    peak: int
    skipped_before: int
    rank: int


class _LineParser(HTMLParser):
    """Parse HTML into lines, tolerating malformed nesting."""

    def __init__(self):
        super().__init__()
        self.lines: list[Line] = []
        self._stack = [_Element(_Container())]
        self._open = Counter()
        self._parts = []
        self._length = 0
        self._after_break = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        is_block = tag in _PARAGRAPH_TAGS or tag in _CONTAINER_TAGS
        if is_block:
            enclosing_tag = self._stack[-1].block
            if enclosing_tag == "p" or enclosing_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self.handle_endtag(enclosing_tag)
        if is_block or tag == "br" and self._after_break:
            self._end_line()
        if tag == "br":
            self._parts.append(" ")
            self._after_break = True
        if tag not in _VOID_TAGS:
            parent, attributes = self._stack[-1], dict(attrs)
            is_main = tag == "main" or attributes.get("role") == "main"
            self._open[tag] += 1
            self._stack.append(
                _Element(
                    self._box_of(tag, attributes, parent, is_main or tag == "article"),
                    tag,
                    tag if is_block else parent.block,
                    "" if is_main else _get_boilerplate_tag(tag, attributes, parent),
                    parent.link and not is_block or tag == "a" and "href" in attributes,
                    parent.article or tag == "article",
                    parent.main or is_main,
                )
            )

    def handle_endtag(self, tag: str) -> None:
        while self._open[tag]:
            element = self._stack[-1]
            if element.tag == element.block:
                self._end_line()
                element.box.end = len(self.lines)
            self._open[self._stack.pop().tag] -= 1
            if element.tag == tag:
                break

    def handle_data(self, data: str) -> None:
        element = self._stack[-1]
        visible_length = len(data.strip())
        if not element.furniture:
            self._parts.append(data)
            self._length += (
                0 if element.link and not element.article else visible_length
            )
            self._after_break &= not visible_length

    def parse_marked_section(self, i: int, report: bool = True) -> int:
        """Treat ``<![`` as the start of a comment, as browsers do; the base class fails on most such input."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        super().close()
        self._end_line()
        for element in self._stack:
            element.box.end = len(self.lines)

    def _box_of(
        self,
        tag: str,
        attributes: dict[str, str | None],
        parent: _Element,
        marked: bool,
    ) -> _Container:
        # An article has explicit boundaries, so containers inside it do not start a new segment. Nor do plain sections.
        if (
            tag not in _CONTAINER_TAGS
            or parent.article
            and tag != "article"
            or tag == "section"
            and not attributes
        ):
            return parent.box
        path = hash((parent.box.path, tag, attributes.get("class")))
        named = tag == "section" or "class" in attributes
        return _Container(parent.box, path, len(self.lines), marked=marked, named=named)

    def _end_line(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            element = self._stack[-1]
            rank = 2 if element.article else int(element.main)
            section_path = element.box.path if element.box.named else None
            self.lines.append(
                Line(
                    text,
                    min(self._length, len(text)),
                    element.box,
                    rank,
                    element.block == "h1",
                    section_path,
                )
            )
        self._parts, self._length = [], 0


def _get_boilerplate_tag(
    tag: str, attributes: dict[str, str | None], parent: _Element
) -> str:
    """Return the element's own or inherited boilerplate tag, or an empty string if it is content."""
    # Some frameworks wrap the whole page in one form.
    if parent.furniture and (parent.furniture, tag) != ("form", "article"):
        return tag if tag in _BOILERPLATE_TAGS else parent.furniture
    # A header inside an article contains its headline, so it is not boilerplate.
    exempt = {"header"} if parent.article else set()
    if tag in _BOILERPLATE_TAGS and tag not in exempt:
        return tag
    if not attributes or tag in ("html", "body"):
        return ""
    names = " ".join(
        attributes.get(name) or "" for name in ("class", "id", "role")
    ).split()
    is_boilerplate = parent.block != "pre" and any(
        _find_boilerplate_words(name) - exempt for name in names
    )
    return (
        tag
        if is_boilerplate
        or "hidden" in attributes
        or _HIDDEN_STYLE.search(attributes.get("style") or "")
        else ""
    )


def _find_boilerplate_words(name: str) -> set[str]:
    words = {word.lower() for word in _NAME_WORD.findall(name)}
    return set() if words & _MODIFIER_WORDS else words & _BOILERPLATE_WORDS


def strip_markup(html: str) -> list[Line]:
    parser = _LineParser()
    parser.feed(
        _OVERLONG_CHAR_REFERENCE.sub(
            "\N{REPLACEMENT CHARACTER}", html.removeprefix("\ufeff")
        )
    )
    parser.close()
    return [line._replace(box=line.box.unwrapped()) for line in parser.lines]


def _split_segments(lines: list[Line], window: int) -> Iterator[_Segment]:
    """Split the page wherever the sum of lengths over ``window`` lines drops to zero."""
    rows: list[Line | None] = []
    for _, container_lines in groupby(lines, lambda line: line.box):
        rows += [None] * window + list(container_lines)
    prefix_sums = list(
        accumulate((row.length if row else 0 for row in rows), initial=0)
    )
    window_sums = [
        prefix_sums[min(i + window, len(rows))] - prefix_sums[i]
        for i in range(len(rows))
    ]
    n_skipped = end = 0
    for has_text, window_starts in groupby(
        range(len(rows)), lambda i: window_sums[i] > 0
    ):
        if has_text:
            first, *rest = window_starts
            start = first + window - 1
            n_skipped = n_skipped + sum(map(bool, rows[end:start]))
            end = first + len(rest) + 1
            segment_lines = list(filter(None, rows[start:end]))
            size = prefix_sums[end] - prefix_sums[start]
            headline_size = sum(
                line.length for line in segment_lines if line.is_headline
            )
            rank = max(line.rank for line in segment_lines)
            yield _Segment(
                segment_lines,
                segment_lines[0].box,
                size,
                headline_size,
                max(window_sums[first:end]),
                n_skipped,
                rank,
            )


def select_dense_lines(
    lines: list[Line], window: int, surge: int, share: float
) -> list[str]:
    """Return the text of each line from the article's first segment through its last."""
    segments = list(_split_segments(lines, window))
    if not segments:
        return []
    # Lower the threshold for pages whose article is too short to reach it.
    threshold = min(surge, max(segment.peak for segment in segments))

    def score_segment(segment: _Segment) -> float:
        has_headline = 0 < segment.headline_size <= segment.size - threshold
        return (
            (segment.peak >= threshold)
            * segment.size
            * (1 if has_headline else share)
            * (1 + segment.rank)
        )

    main_index, main = max(enumerate(segments), key=lambda item: score_segment(item[1]))

    def is_article_segment(index: int, segment: _Segment) -> bool:
        no_menu_between = segment.skipped_before == main.skipped_before
        # If a marked article has its own headline, a headline above it is the site title.
        is_site_title = main.headline_size and segment.rank < main.rank
        is_article_title = (
            index < main_index
            and segment.headline_size > main.headline_size
            and not is_site_title
        )
        if no_menu_between and (segment.box is main.box or is_article_title):
            return True
        has_same_path = segment.box.path == main.box.path or any(
            line.part == main.box.path for line in segment.lines
        )
        return (
            has_same_path or main.box.holds(segment.box)
        ) and segment.peak >= threshold

    article_indices = [
        i for i, segment in enumerate(segments) if is_article_segment(i, segment)
    ]
    return [
        line.text
        for segment in segments[article_indices[0] : article_indices[-1] + 1]
        for line in segment.lines
    ]


def extract_main_text(
    pages: DataFrame, window: int = 3, surge: int = 80, share: float = 0.25
) -> DataFrame:
    """Return ``page_id``, ``url`` and the main ``text`` extracted from ``html`` for each input row.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined in page order
    with a blank line between them. A segment is dense if some sliding window of ``window`` non-boilerplate lines
    contains at least ``surge`` characters.

    The highest-scoring dense segment is selected as the article, with ties going to the first. The score is its size,
    multiplied by ``share`` if it has no headline, and by 2 in ``main`` or 3 in an ``article`` element. The selection is
    extended to its headline, to the rest of its container unless a menu intervenes, and to every dense segment in a
    nested container or one with the same DOM path, regardless of size.

    Null or empty HTML and pages with only links and boilerplate produce empty text. Null URLs are preserved,
    duplicate rows get the same result, and there is no limit on page length or nesting depth.
    """
    if window < 1 or not 0 < share <= 1:
        raise ValueError("window must be positive, and share above 0 and at most 1")

    def extract_batches(batches: Batches) -> Batches:
        for chunk in iter_chunks(batches, "html"):
            parsed_pages = map(strip_markup, chunk["html"].to_pylist())
            texts = [
                "\n\n".join(select_dense_lines(lines, window, surge, share))
                for lines in parsed_pages
            ]
            yield pa.record_batch(
                {"page_id": chunk["page_id"], "url": chunk["url"], "text": texts}
            )

    input_df = pages.select(
        F.col("page_id").cast("long"),
        F.col("url").cast("string"),
        text_or_empty("html"),
    )
    return input_df.filter(F.col("page_id").isNotNull()).mapInArrow(
        extract_batches, "page_id long, url string, text string"
    )
