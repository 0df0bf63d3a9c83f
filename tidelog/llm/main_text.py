"""Main text extraction from web pages by text-to-tag ratio (Weninger, Hsu and Han, "CETR", 2010).

Pages are parsed as an event stream and split into lines at block tags, so minified HTML needs no
special handling. Each line's text-to-tag ratio is smoothed with a Gaussian kernel, and two-means
clustering finds the threshold between content and boilerplate. Ratios alone would drop an article's
heading and short paragraphs, so content lines are then expanded to their enclosing elements. Each
resulting region is kept unless its markup identifies it as a teaser, comments or a label.
"""

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, replace
from html.parser import HTMLParser
from itertools import compress, count, groupby

import numpy as np
from pyspark.sql import Column, DataFrame

from tidelog.llm.workers import map_values, encode_utf8

# HTML tags grouped by their role in a page.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_CONTAINER_TAGS = frozenset("article body center div form html main section td".split())
_BLOCK_TAGS = _HEADING_TAGS.union(
    _CONTAINER_TAGS,
    """address aside blockquote br caption dd details dialog dl dt fieldset figcaption figure footer
    header hgroup hr legend li menu nav ol p pre summary table tbody tfoot th thead
    tr ul""".split(),
)
_NON_TEXT_TAGS = frozenset(
    """audio button canvas datalist iframe noscript object script select style svg template textarea
    title video""".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())

# Maps a start tag to the open tags it implicitly closes, unless a list or table lies between them.
_IMPLIED_END_TAGS = {
    "a": {"a"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "li": {"li"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"tr"},
}
_SCOPE_TAGS = frozenset("dl menu ol table ul".split())

# Keywords in a class, id or role: boilerplate markers, content markers, and modifier prefixes for
# names that only describe a state, such as "has-sidebar".
_BOILERPLATE_KEYWORDS = frozenset(
    """ad ads adsense advert advertisement advertising adverts alert alertdialog banner breadcrumb
    breadcrumbs comment comments complementary consent contentinfo cookie cookies copyright dialog
    disclaimer discussion foot footer gdpr masthead menu menubar modal nav navbar navigation
    newsletter notice pager pagination popup promo recommended related replies reply respond search
    share sharing side sidebar signup social sponsor sponsored subscribe toolbar topbar
    widget""".split()
)
_CONTENT_KEYWORDS = frozenset("article body content entry main post story text".split())
_MODIFIER_KEYWORDS = frozenset("category has is no tag with without".split())

_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# Maximum number of open elements a start tag can affect. Bounds the cost of deep nesting.
_MAX_SEARCH_DEPTH = 32

# Content with fewer characters than this may be a label or a teaser.
_SHORT_TEXT_CHARS = 200
_MAX_LINK_DENSITY = 0.7


def main_text(html: Column | str, sigma: float = 1.0) -> Column:
    """Extract article text, one block per line, dropping menus, ads, comments and similar.

    `sigma` is the smoothing width in lines. Character references are decoded, whitespace within a
    block is collapsed, and `<br>` ends a block. Malformed markup is tolerated and long pages are
    not truncated. Null input and pages without content return an empty string.
    """
    return map_values(
        lambda raw: extract_main_text(raw.decode(errors="replace"), sigma),
        "string",
        encode_utf8(html),
    )


def extract_pages(pages: DataFrame, sigma: float = 1.0) -> DataFrame:
    """Return each row's `page_id` and `url`, even if null, and the `main_text` of `html` as `text`.

    Duplicate rows are preserved, empty input returns no rows, and other columns are ignored.
    """
    return pages.select("page_id", "url", main_text("html", sigma).alias("text"))


def extract_main_text(html: str, sigma: float = 1.0) -> str:
    """Extract the main text of a single page. See `main_text` for details."""
    page = _PageReader()
    page.feed(html)
    page.close()
    prose_chars = np.array([line.prose for line in page.lines], float)
    if not prose_chars.any():
        return ""
    ratios = prose_chars / [max(line.tags, 1) for line in page.lines]
    smoothed = gaussian_smooth(np.log1p(ratios), sigma)
    content_chars = prose_chars * (smoothed >= find_cluster_threshold(smoothed))
    if not content_chars.any():
        content_chars = prose_chars

    # If no element delimits the article, split on menus and boilerplate instead. A run of lines
    # with no content line keeps only its paragraphs and headings.
    output_lines = []
    for region in _find_content_regions(page, content_chars):
        weighted_lines = zip(region.lines, region.content)
        for may_be_content, group in groupby(
            weighted_lines, lambda pair: pair[0].may_be_content
        ):
            lines, weights = zip(*group)
            is_content = any(weights) or not region.element.is_whole_page
            if may_be_content:
                output_lines += (
                    line.text for line in lines if is_content or line.is_running_text
                )
    return "\n".join(output_lines)


def gaussian_smooth(values: np.ndarray, sigma: float) -> np.ndarray:
    """Apply Gaussian smoothing with zero padding at both ends."""
    radius = int(np.ceil(2 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    return np.convolve(values, kernel / kernel.sum())[radius : radius + len(values)]


def find_cluster_threshold(values: np.ndarray) -> float:
    """Return the two-means cluster boundary, with the lower centroid fixed at 0.

    Fixing the centroid avoids splitting a page that is entirely content.
    """
    threshold = values.max() / 2
    while (next_threshold := values[values >= threshold].mean() / 2) < threshold:
        threshold = next_threshold
    return threshold


@dataclass(slots=True, eq=False)
class _Element:
    tag: str
    first_line: int
    end_line: int = 0
    block_tag: str = ""
    is_unseen: bool = False
    is_furniture: bool = False
    in_link: bool = False
    in_article: bool = False
    in_article_header: bool = False
    container_number: int = 0
    classes: str = ""

    @property
    def is_whole_page(self) -> bool:
        return self.tag in ("", "html", "body")

    def holds(self, other: "_Element") -> bool:
        return self.first_line <= other.first_line and other.end_line <= self.end_line

    def is_like(self, other: "_Element") -> bool:
        """Return whether both elements are sections, or share a tag and non-empty classes."""
        same_classes = bool(self.classes) and self.classes == other.classes
        return self.tag == other.tag and (self.tag == "section" or same_classes)


@dataclass(slots=True)
class _Line:
    text: str
    tag: str
    tags: int
    link_share: float
    is_furniture: bool
    container_number: int

    @property
    def prose(self) -> float:
        """The number of text characters, excluding links and boilerplate."""
        return 0 if self.is_furniture else len(self.text) * (1 - self.link_share)

    @property
    def is_title(self) -> bool:
        return self.tag == "h1" and not self.is_furniture

    @property
    def is_running_text(self) -> bool:
        return self.tag == "p" or self.tag in _HEADING_TAGS

    @property
    def may_be_content(self) -> bool:
        is_menu_entry = self.link_share > _MAX_LINK_DENSITY and not self.is_running_text
        return not (self.is_furniture or is_menu_entry)


class _Region:
    """An element's `lines`, with each line's `content` character count after clustering."""

    def __init__(
        self, page: "_PageReader", content_chars: np.ndarray, element: _Element
    ):
        self.element = element
        self.lines = page.lines[element.first_line : element.end_line]
        self.content = content_chars[element.first_line : element.end_line]
        self.weight = self.content.sum()
        self.has_title = any(line.is_title for line in self.lines)
        body = [
            line
            for line in compress(self.lines, self.content)
            if line.tag not in _HEADING_TAGS
        ]
        self.is_full = len(body) > 1 and self.weight >= _SHORT_TEXT_CHARS

    @property
    def has_heading(self) -> bool:
        """Whether the region has a heading, ignoring boilerplate such as "3 comments"."""
        headings = (
            line for line in self.lines if line.tag in _HEADING_TAGS and line.prose
        )
        heading_words = (
            set(_NAME_TOKEN_PATTERN.findall(line.text.lower())) for line in headings
        )
        return any(
            not words or words - _BOILERPLATE_KEYWORDS for words in heading_words
        )

    @property
    def pieces(self) -> Counter[int]:
        """Content characters by direct container. Each comment usually has its own container."""
        chars_by_container: Counter[int] = Counter()
        for line, weight in zip(self.lines, self.content):
            chars_by_container[line.container_number] += weight
        return chars_by_container

    @property
    def is_label(self) -> bool:
        """Whether the region is only short, bare text outside any element marked as content."""
        is_bare = all(
            line.tag in _CONTAINER_TAGS for line in self.lines if line.may_be_content
        )
        return (
            is_bare and self.weight < _SHORT_TEXT_CHARS and not self.element.in_article
        )


def _find_content_regions(
    page: "_PageReader", content_chars: np.ndarray
) -> list[_Region]:
    """Return the main region, other content regions and related short regions, in page order."""
    main = _find_main_region(page, content_chars)
    regions, bounds = [main], [main.element]
    for element, ancestor in _iter_elements_outside_main(page, main.element):
        region = _Region(page, content_chars, element)
        if not _is_teaser_or_comments(region, main, ancestor):
            regions.append(region)
            if (region.weight or element.is_like(main.element)) and not region.is_label:
                bounds.append(element if ancestor.is_whole_page else ancestor)
    content_span = _Element(
        "", min(b.first_line for b in bounds), max(b.end_line for b in bounds)
    )
    regions_in_span = (
        region for region in regions if content_span.holds(region.element)
    )
    return sorted(regions_in_span, key=lambda region: region.element.first_line)


def _find_main_region(page: "_PageReader", content_chars: np.ndarray) -> _Region:
    """Return the region with the most content, preferring those that look like a titled article.

    Each content line counts toward its enclosing `article`, or else its innermost container.
    Elements with a main heading and enough text rank first, since user comments may be longer.
    """
    articles = _find_innermost_elements(
        page, [c for c in page.containers if c.tag == "article"]
    )
    weights: Counter[_Element] = Counter()
    for article, container, weight in zip(
        articles, _find_innermost_elements(page, page.containers), content_chars
    ):
        if weight:
            weights[article or container] += weight
    title_counts = np.cumsum([0, *(line.is_title for line in page.lines)])

    def get_start_line(element: _Element) -> int:
        first = element.first_line
        return first - bool(
            first and page.lines[first - 1].is_title and element.tag != "article"
        )

    def rank(element: _Element) -> tuple[bool, float]:
        has_title = (
            title_counts[element.end_line] > title_counts[get_start_line(element)]
        )
        return has_title and weights[element] >= _SHORT_TEXT_CHARS, weights[element]

    best = max(weights, key=rank)
    return _Region(page, content_chars, replace(best, first_line=get_start_line(best)))


def _iter_elements_outside_main(
    page: "_PageReader", main: _Element
) -> Iterator[tuple[_Element, _Element]]:
    """Yield the outermost containers and the runs of remaining lines outside the main element.

    Each is paired with the innermost container that also encloses the main element.
    """
    common_ancestors = _find_innermost_elements(
        page, [c for c in page.containers if c.holds(main)]
    )
    owners: list[_Element | None] = [None] * len(page.lines)
    for element in [main, *reversed(page.containers)]:
        first, end = element.first_line, element.end_line
        is_outside = end <= main.first_line or main.end_line <= first
        if element is main or (is_outside and first < end and not owners[first]):
            owners[first:end] = [element] * (end - first)

    end = 0
    line_contexts = zip(owners, common_ancestors, page.lines)
    for (owner, parent, _), run in groupby(
        line_contexts, lambda x: (*x[:2], x[0] or x[2].may_be_content)
    ):
        first, end = end, end + len(list(run))
        if owner is not main:
            yield owner or _Element(
                "", first, end, in_article=parent.in_article
            ), parent


def _find_innermost_elements(
    page: "_PageReader", elements: list[_Element]
) -> list[_Element | None]:
    """Return each line's innermost enclosing element. `elements` must be in closing order."""
    pending, stack, innermost = list(elements), [], []
    for line_index in reversed(range(len(page.lines))):
        while pending and pending[-1].end_line > line_index:
            stack.append(pending.pop())
        while stack and stack[-1].first_line > line_index:
            stack.pop()
        innermost.append(stack[-1] if stack else None)
    return innermost[::-1]


def _is_teaser_or_comments(region: _Region, main: _Region, ancestor: _Element) -> bool:
    """Return whether the markup indicates a teaser or comments next to a titled main region."""
    element = region.element
    chars_by_container = region.pieces
    if not main.has_title:
        return False
    if element.tag == "article":
        return region.weight < _SHORT_TEXT_CHARS <= main.weight
    is_continuation = (
        region.has_heading
        or element.is_like(main.element)
        or (element.in_article and not ancestor.in_article)
        or (main.element.tag != "article" and not ancestor.is_whole_page)
        or chars_by_container[ancestor.container_number] >= _SHORT_TEXT_CHARS
        or max(chars_by_container.values()) >= main.weight
    )
    return main.is_full and not is_continuation


class _PageReader(HTMLParser):
    """HTML parser that collects text `lines`, and `containers` in closing order."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[_Line] = []
        self.containers: list[_Element] = []
        self._open = [_Element("", 0)]
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._tags = self._link_chars = 0
        self._numbers = count(1)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS:
            self._end_line()
            if tag != "br":
                self._end_implied({"p"})
        if tag in _IMPLIED_END_TAGS:
            self._end_implied(_IMPLIED_END_TAGS[tag])
        if tag == "h1" and not any(
            self._open_tags[other] for other in _BOILERPLATE_TAGS - {"header"}
        ):
            self._reclaim_article()
        self._tags += 1
        if tag not in _VOID_TAGS:
            self._open.append(self._element(tag, dict(attrs)))
            self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        self._tags += 1
        if tag in _BLOCK_TAGS:
            self._end_line()
        if self._open_tags[tag]:
            while self._pop().tag != tag:
                pass

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        if not element.is_unseen:
            self._pieces.append(data)
            self._link_chars += len(data.strip()) if element.in_link else 0

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse `<![...>` as a comment, as browsers do. The base class may raise on it."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        super().close()
        self._end_line()
        while self._open:
            self._pop()

    def _element(self, tag: str, attributes: dict[str, str | None]) -> _Element:
        parent = self._open[-1]
        names = (
            _tokenize_attributes(attributes)
            if attributes and tag not in ("html", "body")
            else []
        )
        is_content = tag == "main" or any(words <= _CONTENT_KEYWORDS for words in names)
        is_header = tag == "header" or any("header" in words for words in names)
        has_boilerplate_name = not is_content and any(
            words & _BOILERPLATE_KEYWORDS for words in names
        )
        if is_header:
            is_boilerplate = has_boilerplate_name or not parent.in_article
        else:
            is_boilerplate = has_boilerplate_name or tag in _BOILERPLATE_TAGS
        # Some sites wrap the whole page in a form, or never close their header.
        resets_boilerplate = tag == "main" or (
            parent.block_tag in ("form", "header") and (is_content or tag == "article")
        )
        is_block = tag in _BLOCK_TAGS
        skip_text = (
            tag in _NON_TEXT_TAGS
            or (is_boilerplate and not is_block)
            or _is_hidden(attributes)
        )
        return _Element(
            tag,
            len(self.lines),
            block_tag=tag if is_block else parent.block_tag,
            is_unseen=parent.is_unseen or skip_text,
            is_furniture=is_boilerplate
            or (parent.is_furniture and not resets_boilerplate),
            in_link=parent.in_link or (tag == "a" and "href" in attributes),
            in_article=parent.in_article or is_content or tag == "article",
            in_article_header=parent.in_article_header
            or (is_header and parent.in_article),
            container_number=(
                next(self._numbers)
                if tag in _CONTAINER_TAGS
                else parent.container_number
            ),
            classes=attributes.get("class") or "",
        )

    def _reclaim_article(self) -> None:
        """Unmark a titled article as boilerplate, even inside a wrapper such as "sidebar-left"."""
        for element in self._open[-_MAX_SEARCH_DEPTH:]:
            element.is_furniture &= not element.in_article

    def _end_implied(self, tags: set[str]) -> None:
        if not any(self._open_tags[tag] for tag in tags):
            return
        for element in reversed(self._open[-_MAX_SEARCH_DEPTH:]):
            if element.tag in tags:
                while self._pop() is not element:
                    pass
            if (
                element.tag in tags
                or element.tag in _SCOPE_TAGS
                or element.tag in _NON_TEXT_TAGS
            ):
                return

    def _pop(self) -> _Element:
        if self._open[-1].tag in _BLOCK_TAGS:
            self._end_line()
        element = self._open.pop()
        self._open_tags[element.tag] -= 1
        element.end_line = len(self.lines)
        # Treat a single-line container as a paragraph rather than a region.
        is_region = (
            element.tag == "article" or element.end_line - element.first_line > 1
        )
        if not self._open or (element.tag in _CONTAINER_TAGS and is_region):
            self.containers.append(element)
        return element

    def _end_line(self) -> None:
        """Flush the current line. If it has no text, its tag count carries over to the next."""
        if not self._pieces:
            return
        text = " ".join("".join(self._pieces).split())
        if text:
            element = self._open[-1]
            is_byline = (
                element.in_article_header and element.block_tag not in _HEADING_TAGS
            )
            link_density = min(self._link_chars / len(text), 1)
            is_boilerplate = element.is_furniture or is_byline
            tag = element.block_tag
            container_id = element.container_number
            self.lines.append(
                _Line(text, tag, self._tags, link_density, is_boilerplate, container_id)
            )
            self._tags = 0
        self._pieces, self._link_chars = [], 0


def _tokenize_attributes(attributes: dict[str, str | None]) -> list[set[str]]:
    """Split each class, id and role name into lowercase words, skipping modifier names."""
    names = " ".join(
        attributes.get(name) or "" for name in ("class", "id", "role")
    ).split()
    tokenized = (
        [word.lower() for word in _NAME_TOKEN_PATTERN.findall(name)] for name in names
    )
    return [
        set(words)
        for words in tokenized
        if words and words[0] not in _MODIFIER_KEYWORDS
    ]


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    return bool(attributes) and (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or bool(_HIDDEN_STYLE_PATTERN.search(attributes.get("style") or ""))
    )
