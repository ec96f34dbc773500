"""Split an HTML page into text blocks and assign each a page zone based on its markup."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from itertools import dropwhile

# Page zones: boilerplate ("furniture"), the article, a headline outside the article, or unmarked
# when the markup gives no hint.
FURNITURE = "furniture"
ARTICLE = "article"
HEADLINE = "headline"
UNMARKED = "unmarked"

HEADINGS = frozenset(("h1", "h2", "h3", "h4", "h5", "h6"))

# HTML tags grouped by how they affect text extraction. Any other tag starts and ends a block.
_INLINE_TAGS = frozenset(
    """a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr
    picture q rp rt ruby s samp small source span strike strong sub sup time tt u var wbr""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = frozenset(
    """audio button canvas iframe noscript object script select style svg template textarea title
    video""".split()
)
_CLOSED_BY_SIBLING = frozenset("dd dt li td th tr".split())
_ROOT_TAGS = frozenset(("", "html", "body"))
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())

# Keywords in classes, ids and roles that commonly identify boilerplate or the article.
_NAMING_ATTRIBUTES = ("class", "id", "role", "itemprop")
_BOILERPLATE_NAME = re.compile(
    r"""(?<![a-z])(?<!has-)(?<!with-)(?<!no-)(?<!tag-)(?<!category-)(?:ads?|adsbygoogle|advert\w*
    |alert|aside|banner|breadcrumbs?|comment(?:s|list)?|complementary|consent|contentinfo|cookies?
    |copyright|dialog|disclaimer|discussion|foot(?:er)?|gdpr|header|masthead|menu|modal
    |nav(?:bar|igation)?|newsletter|notice|pager|pagination|popup|promo|recommended|related
    |repl(?:y|ies)|search|share|sharing|side(?:bar)?|signup|social|sponsor(?:ed)?|subscribe|teaser
    |toolbar|topbar|widget)(?![a-z])""",
    re.VERBOSE,
)
_ARTICLE_NAME = re.compile(
    r"(?<![a-z])(?:article(?:body)?|content|entry|main|post|story)(?![a-z])"
)
_ADVERT_NAME = re.compile(
    r"(?<![a-z0-9])(?:ads?|adsbygoogle|advert\w*|sponsored)(?![a-z0-9])"
)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")

# Python rejects integer strings with thousands of digits; eight already exceed the Unicode range.
_OVERLONG_CHAR_REF = re.compile(r"&#0*([0-9]{8})[0-9]*")


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element. ``weight`` is the length of the non-link text it contains."""

    tag: str
    parent: Element | None = None
    is_furniture: bool = False
    is_named_article: bool = False
    is_unseen: bool = False
    has_headline: bool = False
    weight: int = 0


@dataclass(slots=True)
class Block:
    """A run of text between block elements, with whitespace collapsed."""

    text: str
    link_chars: int
    element: Element
    zone: str = UNMARKED


def parse_blocks(html: str) -> list[Block]:
    """Parse HTML into blocks in document order, tolerating unclosed, stray and truncated tags."""
    parser = _BlockParser()
    parser.feed(_OVERLONG_CHAR_REF.sub(r"&#\1", html))
    parser.close()
    zones = _assign_zones(parser.elements, parser.blocks)
    for block in parser.blocks:
        block.zone = zones[block.element]
    for block in _find_detached_blocks(parser.elements, parser.blocks):
        block.zone = FURNITURE
    return parser.blocks


def _assign_zones(elements: list[Element], blocks: list[Block]) -> dict[Element, str]:
    """Map each element to its page zone.

    If the article is explicitly marked up, everything else except its headline is boilerplate. An
    inferred container may hold only part of the article, so content outside it stays unmarked.
    """
    root, *descendants = elements
    _compute_weights(elements, blocks, with_furniture=True)
    for element in descendants:
        element.is_furniture &= not _is_wrapper(element, root)
    _compute_weights(elements, blocks, with_furniture=False)

    in_boilerplate = _collect_subtrees(
        descendants, {el for el in descendants if el.is_furniture}
    )
    articles = _find_article_elements(root, descendants, in_boilerplate)
    in_article = _collect_subtrees(descendants, articles)
    lacks_headline = not any(article.has_headline for article in articles)
    is_marked = any(
        article.tag == "article" or article.is_named_article for article in articles
    )
    zones = {root: FURNITURE if is_marked else UNMARKED}
    for element in descendants:
        if element in articles or (element.tag == "h1" and element in in_article):
            zones[element] = ARTICLE
        elif element.tag == "h1" and lacks_headline and element not in in_boilerplate:
            zones[element] = HEADLINE
        elif _is_section_heading(element) and not element.is_furniture:
            zones[element] = zones[element.parent.parent]
        else:
            zones[element] = (
                FURNITURE if element.is_furniture else zones[element.parent]
            )
    return zones


def _find_detached_blocks(elements: list[Element], blocks: list[Block]) -> list[Block]:
    """Find unmarked non-paragraph blocks separated from the article by a menu, footer, etc."""
    article_indices = [i for i, block in enumerate(blocks) if block.zone == ARTICLE]
    if not article_indices or all(block.zone != UNMARKED for block in blocks):
        return []
    landmarks = {
        el for el in elements if el.is_furniture and el.tag in _BOILERPLATE_TAGS
    }
    in_landmark = _collect_subtrees(elements, landmarks)
    return [
        block
        for side in (
            reversed(blocks[: article_indices[0]]),
            blocks[article_indices[-1] + 1 :],
        )
        for block in dropwhile(
            lambda candidate: candidate.element not in in_landmark, side
        )
        if block.zone == UNMARKED and block.element.tag in ("div", *_ROOT_TAGS)
    ]


def _is_section_heading(element: Element) -> bool:
    header = element.parent
    return (
        element.tag in HEADINGS
        and header.tag == "header"
        and header.parent.tag == "section"
    )


def _compute_weights(
    elements: list[Element], blocks: list[Block], with_furniture: bool
) -> None:
    """Set each element's ``weight`` and ``has_headline`` by aggregating over its subtree."""
    for element in elements:
        element.weight, element.has_headline = 0, False
    for block in blocks:
        if block.element.tag == "h1":
            block.element.has_headline = True
        else:
            block.element.weight += len(block.text) - block.link_chars
    for element in reversed(elements[1:]):
        is_included = with_furniture or not element.is_furniture
        is_article_header = element.tag == "header" and element.parent.tag == "article"
        element.parent.has_headline |= element.has_headline and (
            is_included or is_article_header
        )
        element.parent.weight += element.weight if is_included else 0


def _is_wrapper(element: Element, root: Element) -> bool:
    """Return whether an apparent boilerplate element, such as a form, wraps the article."""
    if element.tag == "form" and element.weight > 0.9 * root.weight:
        return True
    may_wrap = (
        element.tag in ("div", "form", "section") and 2 * element.weight > root.weight
    )
    return element.has_headline and (may_wrap or element.tag == "article")


def _collect_subtrees(elements: list[Element], roots: set[Element]) -> set[Element]:
    collected = set(roots)
    for element in elements:
        if element.parent in collected:
            collected.add(element)
    return collected


def _find_article_elements(
    root: Element, descendants: list[Element], in_boilerplate: set[Element]
) -> set[Element]:
    """Find the article containers using the strongest available markup signal."""
    candidates = [
        element
        for element in descendants
        if not element.is_furniture
        and (
            element.has_headline
            or (element not in in_boilerplate and element.weight > 0)
        )
    ]
    dominant = [el for el in candidates if 2 * el.weight > root.weight]
    densest = _find_densest_element(
        [el for el in candidates if el not in in_boilerplate], root
    )
    headline_container = densest
    while headline_container.parent and not headline_container.has_headline:
        headline_container = headline_container.parent
    titled_articles = [
        el for el in candidates if el.tag == "article" and el.has_headline
    ]
    candidate_tiers = (
        [el for el in titled_articles if el not in in_boilerplate],
        titled_articles,
        [
            el
            for el in candidates
            if el.tag == "article" and 3 * el.weight >= root.weight
        ],
        [headline_container],
        [el for el in dominant if el.is_named_article][-1:],
        [el for el in dominant if el is densest],
    )
    non_root_tiers = (
        {el for el in tier if el.tag not in _ROOT_TAGS} for tier in candidate_tiers
    )
    return next(filter(None, non_root_tiers), set())


def _find_densest_element(elements: list[Element], root: Element) -> Element:
    """Return the element whose direct child paragraphs contain the most text."""
    weights = Counter({root: 0})
    for element in elements:
        weights[element.parent] += element.weight if element.tag == "p" else 0
    return max(weights, key=weights.get)


def _get_element_names(tag: str, attributes: dict[str, str]) -> str:
    """Join an element's naming attributes, ignoring heading ids that may just be text slugs."""
    names = {name: attributes.get(name, "") for name in _NAMING_ATTRIBUTES}
    if tag in HEADINGS:
        names["class"] = names["class"].replace("header", "")
        names["id"] = names["id"] if names["id"].isalpha() else ""
    return " ".join(names.values())


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.elements = [Element("")]
        self.blocks: list[Block] = []
        self._open = list(self.elements)
        self._open_tags: Counter[str] = Counter()
        self._containers = list(self.elements)
        self._pieces: list[str] = []
        self._link_chars = 0
        self._in_link = self._after_break = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br" and not self._after_break:
            self._pieces.append(" ")
            self._after_break = True
            return
        if tag not in _INLINE_TAGS and tag not in _IGNORED_TAGS:
            self._end_block()
            innermost = self._containers[-1].tag
            if tag not in _VOID_TAGS and (
                innermost == "p" or innermost == tag in _CLOSED_BY_SIBLING
            ):
                self.handle_endtag(innermost)
        if tag not in _VOID_TAGS:
            self._enter(tag, {name: (value or "").lower() for name, value in attrs})

    def handle_endtag(self, tag: str) -> None:
        closed_tag = None
        while self._open_tags[tag] and closed_tag != tag:
            if self._open[-1] is self._containers[-1]:
                if tag in _INLINE_TAGS:
                    break
                self._end_block()
                self._containers.pop()
            closed_tag = self._open.pop().tag
            self._open_tags[closed_tag] -= 1
        self._in_link &= tag != "a" and self._open_tags["a"] > 0

    def handle_data(self, data: str) -> None:
        if not self._open[-1].is_unseen:
            self._pieces.append(data)
            self._after_break &= data.isspace()
            self._link_chars += len(" ".join(data.split())) if self._in_link else 0

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Treat ``<![`` as the start of a comment, as browsers do, instead of raising an error."""
        return self.parse_bogus_comment(start, report)

    def close(self) -> None:
        if re.match("<[A-Za-z/!?]", self.rawdata):
            self.rawdata = ""
        super().close()
        self._end_block()

    def _enter(self, tag: str, attributes: dict[str, str]) -> None:
        parent = self._open[-1]
        # Per the HTML standard, a nested article is a comment or related content.
        is_nested = tag == "article" and self._open_tags[tag] > 0
        element = Element(
            tag, parent, tag in _BOILERPLATE_TAGS or is_nested, tag == "main"
        )
        element.is_unseen = parent.is_unseen or tag in _IGNORED_TAGS
        if attributes and tag not in ("html", "body"):
            names = _get_element_names(tag, attributes)
            element.is_furniture |= tag != "main" and bool(
                _BOILERPLATE_NAME.search(names)
            )
            element.is_named_article |= bool(_ARTICLE_NAME.search(names))
            element.is_unseen |= "hidden" in attributes
            element.is_unseen |= tag in ("ins", "span") and bool(
                _ADVERT_NAME.search(names)
            )
            element.is_unseen |= bool(_HIDDEN_STYLE.search(attributes.get("style", "")))
        if tag == "a" and "href" in attributes:
            self._in_link |= not self._is_permalink(attributes["href"])
        self.elements.append(element)
        self._open.append(element)
        self._open_tags[tag] += 1
        if tag not in _INLINE_TAGS and tag not in _IGNORED_TAGS:
            self._containers.append(element)

    def _is_permalink(self, href: str) -> bool:
        """Return whether a link is a heading's permalink to its own article or section."""
        tag = self._containers[-1].tag
        is_headline = tag == "h1" and self._open_tags["article"] == 1
        return is_headline or (tag in HEADINGS and href.startswith("#") and href != "#")

    def _end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            self.blocks.append(
                Block(text, min(self._link_chars, len(text)), self._containers[-1])
            )
        self._pieces, self._link_chars, self._after_break = [], 0, False
