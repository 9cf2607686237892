"""Main content extraction from web pages using text-to-tag ratios.

Based on Weninger et al., "CETR: Content Extraction via Tag Ratios" (2010):

1. Stream the page through the standard library's parser, emitting one line per text block.
2. Compute each line's ratio of characters to tags. Links and boilerplate count as markup.
3. Apply Gaussian smoothing, so that a short line surrounded by prose scores like prose.
4. Use two-means clustering to find a per-page threshold between dense and sparse lines.
5. Select the element with the most dense text as the content region. Smoothing blurs its
   boundaries, so the whole element is used to avoid losing a heading or a short final paragraph.
"""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from cartwheel.llm.text import limit_arrow_batch_size, text_or_empty

_FEED_CHARACTERS = 1 << 16

# HTML tags grouped by their role in a page.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title "
    "video".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_CONTAINER_TAGS = frozenset("article body center div html main td".split())
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = (_BOILERPLATE_TAGS | _CONTAINER_TAGS | _HEADING_TAGS).union(
    "address blockquote br caption dd details dl dt fieldset figcaption figure hgroup hr legend li "
    "ol p pre section summary table tbody tfoot th thead tr ul".split()
)
_SIBLING_CLOSED_TAGS = frozenset("a dd dt li td th tr".split())

# Words in a class, id or role that indicate boilerplate.
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies dialog disqus footer header masthead menu "
    "modal nav navbar navigation newsletter notice pager pagination popup promo related replies "
    "reply share sidebar social sponsor sponsored subscribe toolbar widget".split()
)
# Modifier classes such as "has-sidebar" or "tag-social" do not identify the element's own role.
_MODIFIER_CLASS = re.compile(r"\b(?:has|with|no|tag|category)[-_]\S*")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


def main_text(html: Column | str, sigma: float = 1.0) -> Column:
    """Extract the main content as one block per line, in document order, with whitespace collapsed.

    `sigma` is the smoothing width, in lines. Null, empty and boilerplate-only pages yield an empty
    string; text without markup is a single block. If two regions have the same amount of dense
    text, the first is used. Each page is parsed independently and never truncated, so duplicate
    rows get identical results and other columns have no effect.
    """
    limit_arrow_batch_size()

    @arrow_udf("string")
    def extract_batch(pages: pa.Array) -> pa.Array:
        return pa.array([extract(page.as_py(), sigma) for page in pages], pa.string())

    return extract_batch(text_or_empty(html))


def extract(html: str, sigma: float = 1.0) -> str:
    """Extract the main text of a single page."""
    lines = _LineParser().read(html)
    ratios = np.array([line.prose / max(line.tags, 1) for line in lines])
    if not ratios.any():
        return ""
    smoothed = gaussian_smoothing(np.log1p(ratios), sigma)
    dense_mask = smoothed >= min(
        two_means_threshold(smoothed), smoothed[ratios > 0].max()
    )
    region_lines = (
        (lines[index], dense_mask[index])
        for index in _find_content_region(lines, dense_mask)
    )
    return "\n".join(
        line.text for line, is_dense in region_lines if line.belongs(is_dense)
    )


def gaussian_smoothing(values: np.ndarray, sigma: float) -> np.ndarray:
    """Compute a Gaussian-weighted moving average, ignoring weights that fall outside the array."""
    radius = int(np.ceil(3 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    means = np.convolve(values, kernel) / np.convolve(np.ones(len(values)), kernel)
    return means[radius:-radius]


def two_means_threshold(values: np.ndarray) -> float:
    """Return the upper cluster's minimum for the split that minimizes within-cluster variance."""
    sorted_values = np.sort(values)
    if len(sorted_values) == 1:
        return sorted_values[0]
    lower_sizes = np.arange(1, len(sorted_values))
    between_variance = np.cumsum(sorted_values - sorted_values.mean())[:-1] ** 2 / (
        lower_sizes * lower_sizes[::-1]
    )
    return sorted_values[between_variance.argmax() + 1]


class _Element:
    """An open or closed HTML element, with the state inherited from its ancestors."""

    def __init__(self, tag: str, attributes: dict, parent: _Element | None = None):
        self.tag, self.parent = tag, parent
        self.style = (tag, attributes.get("class"))
        self.is_block = tag in _BLOCK_TAGS
        if parent is None:
            self.unseen = self.linked = self.declared = self.marked = self.furniture = (
                False
            )
            self.block = self.region = self
            return
        markers = _boilerplate_markers(tag, attributes)
        if parent.declared:
            markers -= {"header"}
        self.unseen = parent.unseen or tag in _NON_TEXT_TAGS or _is_hidden(attributes)
        self.linked = (
            parent.linked or "href" in attributes or bool(markers and not self.is_block)
        )
        self.marked = self.furniture = bool(markers) and self.is_block
        self.block = self if self.is_block else parent.block
        is_content_root = tag in ("article", "main") or attributes.get("role") == "main"
        self.declared = parent.declared or is_content_root
        opens_region = tag in _CONTAINER_TAGS and parent.region.tag != "article"
        self.region = self if opens_region else parent.region


def _boilerplate_markers(tag: str, attributes: dict) -> set[str]:
    markers = {tag} & _BOILERPLATE_TAGS
    if attributes and tag not in ("html", "body", "main"):
        names = " ".join(attributes.get(name) or "" for name in ("class", "id", "role"))
        words = _NAME_WORD.findall(_MODIFIER_CLASS.sub("", names))
        markers |= {word.lower() for word in words} & _BOILERPLATE_WORDS
    return markers


def _is_hidden(attributes: dict) -> bool:
    style = (attributes.get("style") or "").replace(" ", "")
    return "hidden" in attributes or "display:none" in style


class _Line(NamedTuple):
    text: str
    tags: int
    unlinked: int
    block: _Element

    @property
    def prose(self) -> int:
        """The number of characters that count as text in the text-to-tag ratio."""
        return 0 if self.block.furniture else self.unlinked

    def belongs(self, is_dense: bool) -> bool:
        """Check whether a line in the content region is content, not boilerplate or a link list."""
        is_heading_or_paragraph = (
            self.block.tag == "p" or self.block.tag in _HEADING_TAGS
        )
        return not self.block.furniture and (
            2 * self.unlinked >= len(self.text)
            or (is_dense and self.unlinked > 0)
            or (is_heading_or_paragraph and (is_dense or self.block.declared))
        )


class _LineParser(HTMLParser):
    """Parses HTML into lines of text, tolerating missing and unmatched end tags."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self._open = [_Element("", {})]
        self._open_tags: Counter[str] = Counter()
        self._elements: list[_Element] = []
        self._lines: list[_Line] = []
        self._parts: list[str] = []
        self._tags = self._unlinked = 0

    def read(self, html: str) -> list[_Line]:
        for start in range(0, len(html), _FEED_CHARACTERS):
            self.feed(html[start : start + _FEED_CHARACTERS])
        self.close()
        self._end_line()
        self._settle_furniture()
        return self._lines

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in _BLOCK_TAGS and not self._open[-1].unseen:
            self._end_line()
            if tag != "br":
                self._close("p")
        if tag in _SIBLING_CLOSED_TAGS and self._open[-1].tag == tag:
            self._close(tag)
        self._tags += 1
        if tag not in _VOID_TAGS:
            self._open.append(_Element(tag, dict(attrs), self._open[-1]))
            self._elements.append(self._open[-1])
            self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        self._tags += 1
        self._close(tag)

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        if not element.unseen:
            self._parts.append(data)
            self._unlinked += 0 if element.linked else len(data.strip())

    def _close(self, tag: str) -> None:
        target_count = self._open_tags[tag] - 1
        while self._open_tags[tag] > target_count >= 0:
            if self._open[-1].is_block and not self._open[-1].unseen:
                self._end_line()
            self._open_tags[self._open.pop().tag] -= 1

    def _end_line(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            non_link_chars = min(self._unlinked, len(text))
            self._lines.append(
                _Line(text, self._tags, non_link_chars, self._open[-1].block)
            )
            self._tags = 0
        self._parts, self._unlinked = [], 0

    def _settle_furniture(self) -> None:
        """Propagate boilerplate flags to descendants, except from wrappers of the main content."""
        headline_containers = set()
        article_containers = set()
        for element in reversed(self._elements):
            if element.tag == "h1" or element in headline_containers:
                headline_containers.add(element.parent)
            is_titled_article = (
                element.tag == "article" and element in headline_containers
            )
            if (
                is_titled_article
                or element.tag == "main"
                or element in article_containers
            ):
                article_containers.update((element, element.parent))
        for element in self._elements:
            wraps_content = element in article_containers or (
                element.tag == "form" and element in headline_containers
            )
            element.furniture = element.parent.furniture or (
                element.marked and not wraps_content
            )


def _find_content_region(lines: list[_Line], dense_mask: np.ndarray) -> list[int]:
    """Return the line indices of the top-scoring region, its matching siblings and their headline."""
    scores: Counter[_Element] = Counter()
    for line, is_dense in zip(lines, dense_mask):
        if line.prose and (is_dense or line.block.declared):
            scores[line.block.region] += line.prose if is_dense else 1
    titled_regions = {
        line.block.region
        for line in lines
        if line.block.tag == "h1" and line.block.declared
    }
    best_region = max(
        scores, key=lambda r: (r in titled_regions and r.tag == "article", scores[r])
    )
    membership = {
        r: True
        for r in scores
        if r.parent is best_region.parent and r.style == best_region.style
    }
    region_indices = [
        i
        for i, line in enumerate(lines)
        if _is_in_region(line.block.region, membership)
    ]
    headline_indices = [
        i
        for i in range(region_indices[-1] + 1)
        if lines[i].block.tag == "h1" and lines[i].prose
    ]
    return sorted(
        {*headline_indices[-1:], *range(region_indices[0], region_indices[-1] + 1)}
    )


def _is_in_region(element: _Element | None, membership: dict[_Element, bool]) -> bool:
    """Resolve region membership from the nearest cached ancestor, and cache it along the path."""
    path = []
    while element is not None and element not in membership:
        path.append(element)
        element = element.parent
    in_region = membership.get(element, False)
    membership.update(dict.fromkeys(path, in_region))
    return in_region
