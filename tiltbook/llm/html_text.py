"""Extract the main text of web pages using tag ratios (Weninger et al., "CETR", WWW 2010).

Each page is parsed into lines, one per text block. The text-to-tag ratios are smoothed across neighbouring lines and
split into a low and a high cluster. The element containing most of the high cluster is the content region. Its short
lines are kept regardless of their own ratios. Boilerplate within the region is removed: containers identified by
their tag, attributes or first line, and containers that are mostly links.
"""

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import length, struct

from tiltbook.llm.batches import map_values
from tiltbook.llm.columns import sanitize_text, with_struct_fields

# HTML tags grouped by structural role.
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PROSE_TAGS = _HEADING_TAGS | frozenset(
    "p pre blockquote ul ol li dl dt dd figure figcaption caption".split()
)
_TABLE_TAGS = frozenset("table thead tbody tfoot tr".split())
_BOILERPLATE_TAGS = frozenset("nav menu header footer aside form dialog".split())
_SECTION_TAGS = frozenset(
    "html body main article section div center address details summary fieldset td th".split()
)
_BLOCK_TAGS = (
    _PROSE_TAGS | _TABLE_TAGS | _BOILERPLATE_TAGS | _SECTION_TAGS | {"br", "hr"}
)
_IGNORED_TAGS = frozenset(
    "title script style noscript template svg canvas iframe video audio select textarea button".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Open elements that each start tag implicitly closes. Any block also closes an open paragraph.
_CELL_TAGS = {"td", "th"}
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": _CELL_TAGS,
    "th": _CELL_TAGS,
    "tr": {"tr", *_CELL_TAGS},
}

# Keywords in class, id and role attributes that indicate boilerplate.
_BOILERPLATE_WORDS = frozenset(
    """nav navbar navigation menu menubar breadcrumb breadcrumbs pagination pager toolbar topbar search
    header masthead banner footer foot contentinfo copyright legal sidebar side aside rail widget complementary
    related recommended share sharing social cookie cookies consent gdpr notice alert dialog popup modal
    ad ads advert adverts advertisement advertising sponsor sponsored promo newsletter subscribe signup login form
    comment comments reply replies responses discussion""".split()
)
_ARTICLE_WORDS = frozenset("article post entry story".split())
# Labels that introduce an advert or a comment thread, in English, German, Spanish and French.
_ADVERT_LABEL = re.compile(
    r"(?i)\W*(?:advertisement|sponsored(?: content)?|anzeige|werbung|publicidad|publicité)\W*"
)
_COMMENTS_LABEL = re.compile(
    r"(?i)(?:\d+ |reader )?(?:comments?|kommentare?|comentarios?|commentaires?)(?: \(\d+\))?:?"
    r"|\d+ (?:repl(?:y|ies)|responses?)|leave a (?:comment|reply)"
)
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_OPEN_MARKUP = re.compile("<[A-Za-z/!?]")
_OVERLONG_REFERENCE = re.compile("&#[0-9]{1000,};?")

_FEED_CHARS = 1 << 16
# Gaussian weights with a standard deviation of one line.
_GAUSSIAN_KERNEL = np.exp(-0.5 * np.arange(-2, 3) ** 2)
_MAX_LINK_DENSITY = 0.6
_MAX_LINES_AFTER_TITLE = 4
_MAX_ADVERT_CHARS = 300
_MIN_LINKS_IN_CONTAINER = 3
# Weight multiplier that lets a region with the title outrank longer regions without it, such as unmarked comments.
_TITLE_BONUS = 4


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add the main ``text`` extracted from each page's full ``html``, and its length as ``n_chars``.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined with newlines. Null
    pages and pages with only boilerplate and links yield an empty string. Malformed markup is parsed on a best-effort
    basis. All rows are kept, including duplicates, and existing ``text`` and ``n_chars`` columns are overwritten.
    """
    text = struct(map_values(sanitize_text("html"), main_text, "string").alias("text"))
    return with_struct_fields(pages, text).withColumn(
        "n_chars", length("text").cast("long")
    )


def main_text(html: str) -> str:
    """Extract the main text of one page. If several regions tie, the first is used."""
    page = _Page(html)
    if not page.lines:
        return ""
    char_counts, link_chars, tag_counts = np.array(
        [(len(line.text), line.linked, line.tags) for line in page.lines]
    ).T
    is_boilerplate = _boilerplate_line_mask(page, char_counts)
    is_link_dense = link_chars > _MAX_LINK_DENSITY * char_counts
    content_chars = np.where(
        is_boilerplate | is_link_dense, 0, char_counts - link_chars
    )
    is_high_ratio = _high_cluster_mask(
        _gaussian_smooth(np.log1p(content_chars / np.maximum(tag_counts, 1)))
    )
    content_indices = np.flatnonzero(is_high_ratio & (content_chars > 0)).tolist()
    if not content_indices:
        return ""

    def should_keep_line(i: int) -> bool:
        block = page.lines[i].block
        if is_link_dense[i]:
            return block.tag == "h1" or (
                is_high_ratio[i] and block.tag in _HEADING_TAGS | _CELL_TAGS | {"p"}
            )
        return (
            block.article is not None
            or block.tag in _PROSE_TAGS
            or content_indices[0] <= i <= content_indices[-1]
        )

    weights = Counter()
    for i in content_indices:
        weights[page.lines[i].block.region] += int(content_chars[i])
    selected = _extend_to_title(
        page, _select_main_region_lines(page, weights), is_link_dense
    )
    if is_link_dense[selected].sum() >= _MIN_LINKS_IN_CONTAINER:
        is_boilerplate |= _ranges_to_line_mask(
            page,
            _find_link_containers(
                page, is_link_dense, content_chars, content_chars[selected].sum()
            ),
        )
    return "\n".join(
        page.lines[i].text
        for i in selected
        if not is_boilerplate[i] and should_keep_line(i)
    )


def _gaussian_smooth(ratios: np.ndarray) -> np.ndarray:
    unpadded = slice(
        len(_GAUSSIAN_KERNEL) // 2, len(_GAUSSIAN_KERNEL) // 2 + len(ratios)
    )
    return (
        np.convolve(ratios, _GAUSSIAN_KERNEL)[unpadded]
        / np.convolve(np.ones(len(ratios)), _GAUSSIAN_KERNEL)[unpadded]
    )


def _high_cluster_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask of the high cluster in the optimal 2-means split, with the low centroid fixed at zero."""
    descending = np.sort(values)[::-1]
    explained_sum_squares = np.cumsum(descending) ** 2 / np.arange(1, len(values) + 1)
    return values >= descending[explained_sum_squares.argmax()]


class _Element:
    """An HTML element with its line range [``first``, ``end``), ``parent`` block and inherited state."""

    def __init__(
        self,
        tag: str,
        attributes: dict[str, str | None],
        parent: "_Element | None",
        first_line: int,
    ):
        self.tag = tag
        self.classes = attributes.get("class")
        self.first = first_line
        self.end = first_line
        self.parent = parent and parent.block
        inherited = (
            (parent.article, parent.unseen, parent.linked)
            if parent
            else (None, False, False)
        )
        self.article, self.unseen, self.linked = inherited
        self.block = self if tag in _BLOCK_TAGS or not parent else parent.block
        self.ends_line = self.block is self and not self.unseen
        self.region = self

        keywords = {tag} & _BOILERPLATE_TAGS
        if attributes:
            attribute_text = " ".join(
                attributes.get(name) or "" for name in ("class", "id", "role")
            )
            keywords |= {word.lower() for word in _NAME_WORD.findall(attribute_text)}
            self.unseen = (
                self.unseen
                or "hidden" in attributes
                or _HIDING_STYLE.search(attributes.get("style") or "")
            )
        if self.article or keywords & _ARTICLE_WORDS:
            keywords.discard("header")
        # Treat a nested article as a comment on the enclosing article.
        is_boilerplate = bool(
            keywords & _BOILERPLATE_WORDS and tag not in _HEADING_TAGS
        ) or bool(tag == "article" and self.article)
        self.furniture = (
            is_boilerplate
            and tag in _BLOCK_TAGS
            and tag not in ("html", "body", "main")
        )
        self.linked = (
            self.linked
            or "href" in attributes
            or (is_boilerplate and tag not in _BLOCK_TAGS and self.block.tag != "pre")
        )
        self.unseen = self.unseen or tag in _IGNORED_TAGS
        if tag == "article":
            self.article = self.article or self


class _Line(NamedTuple):
    """A block's text, with its link character count and the number of tags since the previous line."""

    text: str
    linked: int
    tags: int
    block: _Element


class _Page(HTMLParser):
    """An HTML parser that collects a page's ``lines`` and block ``elements`` in document order."""

    def __init__(self, html: str):
        super().__init__()
        self.lines: list[_Line] = []
        self.elements = [_Element("", {}, None, 0)]
        self._open = self.elements.copy()
        self._open_tags = Counter()
        self._parts, self._linked, self._tags = [], 0, 0

        html = _OVERLONG_REFERENCE.sub("\N{REPLACEMENT CHARACTER}", html)
        for start in range(0, len(html), _FEED_CHARS):
            self.feed(html[start : start + _FEED_CHARS])
        # Match browser behaviour: an unterminated tag or comment is not treated as text.
        if not _OPEN_MARKUP.match(self.rawdata):
            self.close()
        while self._open:
            self._close_innermost()
        for element in self.elements[1:]:
            inherits_region = (
                element.end - element.first < 2
                or element.tag in _PROSE_TAGS
                or element.tag in _TABLE_TAGS
            )
            element.region = element.article or (
                element.parent.region if inherits_region else element
            )

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS and not self._open[-1].unseen:
            self._end_line()
        while (
            tag in _BLOCK_TAGS
            and tag != "br"
            and self._open[-1].block.tag in ("p", *_IMPLIED_END_TAGS.get(tag, ()))
        ):
            if self._open[-1].tag in _IGNORED_TAGS:
                break
            self._close_innermost()
        self._tags += 1
        if tag not in _VOID_TAGS:
            self._open.append(
                _Element(tag, dict(attrs), self._open[-1], len(self.lines))
            )
            self._open_tags[tag] += 1
            if tag in _BLOCK_TAGS:
                self.elements.append(self._open[-1])

    def handle_endtag(self, tag: str) -> None:
        self._tags += 1
        if self._open_tags[tag]:
            while self._close_innermost().tag != tag:
                pass

    def handle_data(self, data: str) -> None:
        if not self._open[-1].unseen:
            self._parts.append(data)
            if self._open[-1].linked:
                self._linked += len(" ".join(data.split()))

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![`` as a comment, as browsers do; the base class may raise on it."""
        return self.parse_bogus_comment(i, report)

    def _close_innermost(self) -> _Element:
        element = self._open[-1]
        if element.ends_line:
            self._end_line()
        element.end = len(self.lines)
        self._open_tags[element.tag] -= 1
        return self._open.pop()

    def _end_line(self) -> None:
        if self._parts and (text := " ".join("".join(self._parts).split())):
            self.lines.append(
                _Line(text, self._linked, self._tags, self._open[-1].block)
            )
            self._tags = 0
        self._parts, self._linked = [], 0


def _boilerplate_line_mask(page: _Page, char_counts: np.ndarray) -> np.ndarray:
    """Return a mask of the lines in containers whose label or markup identifies them as boilerplate.

    Markup hints are ignored for containers that wrap the page's main landmark and most of its text.
    """
    char_offsets = [0, *np.cumsum(char_counts).tolist()]
    landmarks = (
        element.first
        for tag in ("main", "h1", "article")
        for element in page.elements
        if element.tag == tag
    )
    landmark = next(landmarks, -1)

    def is_page_wrapper(element: _Element) -> bool:
        return (
            element.first <= landmark < element.end
            and 2 * (char_offsets[element.end] - char_offsets[element.first])
            > char_offsets[-1]
        )

    boilerplate_ranges = [
        range(element.first, element.end)
        for element in page.elements
        if element.furniture and not is_page_wrapper(element)
    ]
    return _ranges_to_line_mask(
        page, [*boilerplate_ranges, *_find_labelled_containers(page, char_offsets)]
    )


def _find_labelled_containers(page: _Page, char_offsets: list[int]) -> Iterator[range]:
    """Yield the line ranges of adverts and comment threads that start with a recognized label."""
    for i, line in enumerate(page.lines):
        block = line.block
        if block.tag in ("p", "div") and _ADVERT_LABEL.fullmatch(line.text):
            container = _find_enclosing_container(block)
            is_small = (
                char_offsets[container.end] - char_offsets[i] <= _MAX_ADVERT_CHARS
            )
            is_advert = container.first == i and container.tag == "div" and is_small
            yield range(i, container.end if is_advert else i + 1)
        elif (
            block.tag in _HEADING_TAGS
            and block.tag != "h1"
            and _COMMENTS_LABEL.fullmatch(line.text)
        ):
            container = _find_enclosing_container(block)
            if container.first == i and container.tag in ("div", "section"):
                # Each comment has its own container, whereas an article section about comments continues with prose.
                next_block = page.lines[i + 1].block
                if (
                    next_block.parent is not container
                    or next_block.tag not in _PROSE_TAGS
                ):
                    yield range(i, container.end)


def _find_enclosing_container(block: _Element) -> _Element:
    """Return the nearest multi-line element among ``block`` and its ancestors, falling back to the root."""
    while block.parent and block.end - block.first < 2:
        block = block.parent
    return block


def _find_link_containers(
    page: _Page, is_link_dense: np.ndarray, content_chars: np.ndarray, region_chars: int
) -> Iterator[range]:
    """Yield the line ranges of link-dense containers with no title and less than half as much text as the region."""
    is_title = [line.block.tag == "h1" for line in page.lines]
    prefix_sums = np.cumsum(
        [(0, 0, 0), *zip(is_link_dense, is_title, content_chars, strict=True)], axis=0
    )
    for container in page.elements:
        if container.tag in ("div", "section"):
            link_count, title_count, char_count = (
                prefix_sums[container.end] - prefix_sums[container.first]
            )
            is_link_list = (
                link_count >= _MIN_LINKS_IN_CONTAINER
                and 2 * link_count > container.end - container.first
            )
            if is_link_list and not title_count and 2 * char_count < region_chars:
                yield range(container.first, container.end)


def _ranges_to_line_mask(page: _Page, line_ranges: Iterable[range]) -> np.ndarray:
    depth_deltas = np.zeros(len(page.lines) + 1, np.int64)
    for line_range in line_ranges:
        depth_deltas[line_range.start] += 1
        depth_deltas[line_range.stop] -= 1
    return np.cumsum(depth_deltas[:-1]) > 0


def _select_main_region_lines(page: _Page, weights: Counter) -> list[int]:
    """Return the line indices of the highest-scoring region and any sibling sections that continue it."""
    titled_regions = {
        line.block.region for line in page.lines if line.block.tag == "h1"
    }
    best = max(
        weights,
        key=lambda region: weights[region]
        * (_TITLE_BONUS if region in titled_regions else 1),
    )
    siblings = [
        element
        for element in page.elements
        if element.parent is best.parent and element.tag == best.tag
    ]
    if best.article or (best in titled_regions and best.tag != "section"):
        sections = [best]
    elif best.classes or best.tag == "section":
        sections = [sibling for sibling in siblings if sibling.classes == best.classes]
    else:
        sections = [
            sibling for sibling in siblings if 2 * weights[sibling] >= weights[best]
        ]
    return [i for section in sections for i in range(section.first, section.end)]


def _extend_to_title(
    page: _Page, selected: list[int], is_link_dense: np.ndarray
) -> list[int]:
    """Extend the ``selected`` line indices back to a title just above them, unless they already include one."""
    if not any(page.lines[i].block.tag == "h1" for i in selected):
        for i in reversed(
            range(max(selected[0] - _MAX_LINES_AFTER_TITLE, 0), selected[0])
        ):
            if is_link_dense[i]:
                break
            if page.lines[i].block.tag == "h1":
                return [*range(i, selected[0]), *selected]
    return selected
