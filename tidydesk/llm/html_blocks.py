"""Split a web page into text blocks, each with shallow features for boilerplate detection.

(Kohlschütter, Fankhauser and Nejdl, "Boilerplate detection using shallow text features", 2010.)
"""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from operator import attrgetter

FEATURE_NAMES = (
    "words",
    "link_density",
    "neighbour_link_density",
    "neighbour_words",
    "previous_words",
    "previous_link_density",
    "next_words",
    "next_link_density",
    # 1 inside an element whose tag, role, class or id marks it as boilerplate.
    "furniture",
    # 2 inside the page's <article>, 1 inside its main content container, 0 if it has neither, and -1 outside.
    "enclosure",
    "heading",
    "before_headline",
)

# HTML tag categories: void, not rendered as text, inline, heading, and document root.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = set(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
_INLINE_TAGS = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr picture q ruby s samp small "
    "source span strike strong sub sup time tt u var wbr".split()
)
_HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
_ROOT_TAGS = {"html", "body"}
# The open elements, in addition to <p>, that each start tag implicitly closes, innermost first.
_IMPLIED_END_TAGS = {
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "li": ("li",),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Tags and role, class or id keywords that commonly mark boilerplate.
_BOILERPLATE_TAGS = set("aside dialog footer form menu nav".split())
_BOILERPLATE_KEYWORDS = set(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies dialog discussion footer masthead menu modal nav navbar navigation newsletter notice "
    "pagination popup promo related replies reply share sharing sidebar social sponsor sponsored subscribe "
    "widget".split()
)
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(eq=False)
class _Element:
    """An HTML element with its boilerplate (``furniture``) and header flags, and aggregates over its subtree."""

    tag: str
    parent: "_Element | None"
    furniture: bool = False
    header: bool = False
    unseen: bool = False
    classes: str | None = None
    holds_headline: bool = False
    holds_article: bool = False
    all_words: float = 0.0
    story_words: float = 0.0
    in_story: bool = False


@dataclass
class _Block:
    text: str
    words: int
    link_density: float
    element: _Element

    @property
    def plain_words(self) -> float:
        return self.words * (1 - self.link_density)


class _BlockParser(HTMLParser):
    """Splits a page into text blocks at block-level tags. Missing and unmatched end tags are tolerated."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.elements = [_Element("html", None)]
        self.blocks = []
        self._open = self.elements[:]
        self._open_tags = Counter()
        self._boxes = self.elements[:]
        self._pieces = []
        self._link_chars = 0

    def _end_block(self) -> None:
        if words := "".join(self._pieces).split():
            text = " ".join(words)
            self.blocks.append(
                _Block(
                    text,
                    len(words),
                    self._link_chars / (len(text) - len(words) + 1),
                    self._boxes[-1],
                )
            )
        self._pieces, self._link_chars = [], 0

    def handle_starttag(self, tag: str, attrs: list) -> None:
        starts_block = tag not in _INLINE_TAGS and tag not in _NON_TEXT_TAGS
        if tag == "a":
            self.handle_endtag(tag)
        elif (
            starts_block
            and tag != "br"
            and not (
                self._open[-1].unseen and any(map(self._open_tags.get, _NON_TEXT_TAGS))
            )
        ):
            for end_tag in ("p", *_IMPLIED_END_TAGS.get(tag, ())):
                if self._boxes[-1].tag == end_tag:
                    self.handle_endtag(end_tag)
        starts_block = starts_block and not self._open[-1].unseen
        if starts_block:
            self._end_block()
        if tag in _VOID_TAGS:
            return

        attributes = dict(attrs)
        names = " ".join(attributes.get(name) or "" for name in ("role", "class", "id"))
        tokens = (
            set()
            if tag in _ROOT_TAGS
            else {token.lower() for token in _NAME_TOKEN_PATTERN.findall(names)}
        )
        # Per the HTML standard, a nested <article> is a comment on the outer one.
        is_comment = tag == "article" and self._open_tags[tag] > 0
        is_boilerplate = (
            tag in _BOILERPLATE_TAGS
            or is_comment
            or not tokens.isdisjoint(_BOILERPLATE_KEYWORDS)
        )
        is_hidden = (
            tag in _NON_TEXT_TAGS
            or "hidden" in attributes
            or bool(_HIDDEN_STYLE_PATTERN.search(attributes.get("style") or ""))
        )
        skip_text = (
            self._open[-1].unseen
            or is_hidden
            or (is_boilerplate and tag in _INLINE_TAGS)
        )
        element = _Element(
            tag,
            self._boxes[-1],
            is_boilerplate,
            "header" in {tag, *tokens},
            skip_text,
            attributes.get("class"),
        )
        self._open.append(element)
        self._open_tags[tag] += 1
        if starts_block:
            self._boxes.append(element)
            self.elements.append(element)

    def handle_endtag(self, tag: str) -> None:
        if tag == "p" and not self._open[-1].unseen:
            self._end_block()
        while self._open_tags[tag]:
            closed = self._open.pop()
            self._open_tags[closed.tag] -= 1
            if closed is self._boxes[-1]:
                self._end_block()
                self._boxes.pop()
            if closed.tag == tag:
                break

    def handle_data(self, data: str) -> None:
        if not self._open[-1].unseen:
            self._pieces.append(data)
            if self._open_tags["a"]:
                self._link_chars += sum(map(len, data.split()))

    def flatten(self, html: str) -> tuple[list[_Element], list[_Block]]:
        """Parse a page and return its block-level elements and text blocks, both in document order."""
        # Browsers treat "<![" as the start of a comment, whereas some versions of HTMLParser raise an error.
        self.feed(html.removeprefix("\N{BYTE ORDER MARK}").replace("<![", "<! ["))
        self.close()
        self._end_block()
        return self.elements, self.blocks


def _propagate_boilerplate_flags(
    elements: list[_Element], blocks: list[_Block]
) -> None:
    """Propagate boilerplate and header flags to descendants, except from article wrappers like ``has-sidebar``."""
    for block in blocks:
        block.element.all_words += block.plain_words
        block.element.holds_headline |= block.element.tag == "h1"
    for element in reversed(elements[1:]):
        element.holds_article |= element.tag == "main" or (
            element.tag == "article" and element.holds_headline
        )
        element.parent.all_words += element.all_words
        element.parent.holds_headline |= element.holds_headline
        element.parent.holds_article |= element.holds_article
    root = elements[0]
    for element in elements[1:]:
        is_implicit_article = (
            element.holds_headline
            and not root.holds_article
            and 2 * element.all_words > root.all_words
        )
        keep_flags = not (element.holds_article or is_implicit_article)
        element.furniture = element.parent.furniture or (
            keep_flags and element.furniture
        )
        element.header = element.parent.header or (keep_flags and element.header)


def _find_article_containers(
    elements: list[_Element], blocks: list[_Block], headline: _Block | None
) -> list[_Element]:
    """Return the elements that contain the page's main content.

    Prefer <article> elements, then the headline's nearest ancestor with enough body text, then the container with
    the most body text.
    """
    child_counts = Counter(
        [
            *(block.element for block in blocks),
            *(element.parent for element in elements),
        ]
    )
    direct_word_counts = Counter()
    for block in blocks:
        if not (
            block.element.furniture
            or block.element.header
            or block.element.tag in _HEADING_TAGS
        ):
            block.element.story_words += block.plain_words
            container = (
                block.element
                if child_counts[block.element] > 1
                else block.element.parent or block.element
            )
            direct_word_counts[container] += block.plain_words
    for element in reversed(elements[1:]):
        element.parent.story_words += element.story_words

    def expand_container(element: _Element, min_fraction: float) -> list[_Element]:
        """Return the nearest container with at least ``min_fraction`` of the body text, and its matching siblings."""
        while element.story_words < min_fraction * elements[0].story_words:
            element = element.parent
        if not (element.classes or element.tag == "section"):
            return [element]
        sibling_key = attrgetter("parent", "tag", "classes")
        return [
            other for other in elements if sibling_key(other) == sibling_key(element)
        ]

    def find_by_tag(tag: str) -> list[_Element]:
        candidates = [
            element
            for element in elements
            if element.tag == tag and not element.furniture
        ]
        if with_headline := [
            element for element in candidates if element.holds_headline
        ]:
            return with_headline
        if (
            not candidates
            or 4 * sum(element.story_words for element in candidates)
            < elements[0].story_words
        ):
            return []
        return [
            *candidates,
            *([headline.element] if headline and not headline.element.header else []),
        ]

    if articles := find_by_tag("article"):
        return articles
    containers = expand_container(headline.element, 1 / 4) if headline else []
    # A headline in the page-level header is the site name.
    if not containers or (headline.element.header and containers[0].tag in _ROOT_TAGS):
        containers = expand_container(
            max(direct_word_counts, key=direct_word_counts.get, default=elements[0]),
            1 / 2,
        )
    # The main content never extends beyond the page's <main>.
    return (find_by_tag("main") if containers[0].holds_article else []) or containers


def extract_text_blocks(html: str) -> list[tuple]:
    """Return a ``(text, *features)`` tuple for each block, in document order.

    The text has character references decoded and whitespace collapsed. Features are ordered as in ``FEATURE_NAMES``.
    """
    elements, blocks = _BlockParser().flatten(html)
    _propagate_boilerplate_flags(elements, blocks)
    headline_indices = [
        i
        for i, block in enumerate(blocks)
        if block.element.tag == "h1" and not block.element.furniture
    ]
    headline_index = min(
        headline_indices,
        key=lambda i: (blocks[i].element.header, -blocks[i].plain_words),
        default=None,
    )

    containers = _find_article_containers(
        elements, blocks, None if headline_index is None else blocks[headline_index]
    )
    for container in containers:
        container.in_story = True
    for element in elements[1:]:
        element.in_story |= element.parent.in_story
    enclosure = (
        2
        if containers[0].tag == "article"
        else int(containers[0].tag not in _ROOT_TAGS)
    )
    first_headline_index = next(
        (
            i
            for i in headline_indices
            if i == headline_index or not blocks[i].element.header
        ),
        0,
    )

    sentinel = _Block("", 0, 0.0, elements[0])
    rows = []
    for i, (prev_block, block, next_block) in enumerate(
        zip([sentinel, *blocks], blocks, [*blocks[1:], sentinel])
    ):
        is_heading = block.element.tag in _HEADING_TAGS
        features = (
            block.words,
            block.link_density,
            max(prev_block.link_density, next_block.link_density),
            max(prev_block.words, next_block.words),
            prev_block.words,
            prev_block.link_density,
            next_block.words,
            next_block.link_density,
            block.element.furniture
            or (block.element.header and not (is_heading and enclosure > 0)),
            enclosure if block.element.in_story else -1,
            is_heading,
            i < first_headline_index,
        )
        rows.append((block.text, *map(float, features)))
    return rows
