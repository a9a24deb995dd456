"""Parse an HTML page into text blocks and score their containers for main content extraction."""

import html
import re
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache

# Standard HTML elements: void (no end tag), raw text (content not rendered) and inline.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = "script style title textarea noscript iframe".split()
_INLINE_TAGS = set(
    """a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q s samp
    small span strike strong sub sup time tt u var wbr""".split()
)
# Elements that are implicitly closed by another start tag of the same name.
_IMPLICITLY_CLOSED_TAGS = {"li", "dt", "dd", "tr", "td", "th", "option"}
# Elements that can contain an article.
_CONTAINER_TAGS = {"body", "main", "article", "section", "div", "td", "center"}
# Containers whose tag does not describe their content.
_NON_SEMANTIC_TAGS = {"div", "td", "center"}

# Tags, ARIA roles, and class or id keywords that identify boilerplate around an article.
_BOILERPLATE_TAGS = set(
    "nav menu header footer aside form button select dialog template svg object".split()
)
_BOILERPLATE_ROLES = set(
    "navigation menu menubar banner contentinfo complementary search form dialog alert".split()
)
_BOILERPLATE_WORDS = set(
    """nav navbar navigation menu breadcrumb breadcrumbs pagination pager header masthead topbar
    footer sidebar aside widget related recommended share sharing social notice cookie cookies
    consent banner popup modal newsletter subscribe signup login ad ads advert adverts advertisement
    advertising sponsor sponsored promo comment comments reply replies discussion""".split()
)
_ARTICLE_WORDS = {"article", "content", "entry", "main", "post", "story"}
# Classes with these prefixes describe a state or topic, e.g. has-sidebar or tag-social.
_MODIFIER_PREFIXES = ("has-", "is-", "no-", "with-", "tag-", "category-")

# Fraction of a container's weight propagated to its parent, so the innermost one scores highest.
_DECAY = 0.8
# An article is self-contained: its descendants propagate their full weight, but it propagates little.
_ARTICLE_DECAY = 0.3
_ARTICLE_TAG_BONUS = 1.6
_HEADLINE_BONUS = 1.3
_ARTICLE_WORD_BONUS = 1.15
_MAX_PATH_DEPTH = 8

# An element with at least this many links and only separators between them is treated as a menu.
_MENU_LINKS = 3
_SEPARATORS = " \t\r\n\xa0|/,·•»›>-–—"

_MARKUP_PATTERN = re.compile(
    rf"""<!--.*?(?:-->|\Z)
    | <(?P<raw>{"|".join(_RAW_TEXT_TAGS)})(?=[\s/>]).*?(?:</(?P=raw)\s*+>|\Z)
    | <(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)
      (?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)
    | <[!?/][^>]*+(?:>|\Z)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_CAMEL_CASE_BOUNDARY_PATTERN = re.compile(r"(?<=[a-z]{2})(?=[A-Z][a-z]{2})")
# Allow a numeric suffix (sidebar2), but treat letters between digits (c9ad4f) as part of a hash.
_NAME_WORD_PATTERN = re.compile(r"(?<![a-z0-9])([a-z]++)[0-9]{0,3}(?![a-z0-9])")
# Python rejects integer strings with thousands of digits, and no code point needs more than seven.
_LONG_CHAR_REF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


@dataclass(frozen=True)
class _ElementTraits:
    """Features derived from an element's tag and attributes."""

    step: str
    exact_step: str
    is_furniture: bool
    is_header: bool
    bonus: float


@lru_cache(maxsize=4096)
def _classify_element(tag: str, attribute_text: str) -> _ElementTraits:
    normalised = _CAMEL_CASE_BOUNDARY_PATTERN.sub("-", attribute_text).lower()
    attributes = {
        name: value.strip("\"'")
        for name, value in _ATTRIBUTE_PATTERN.findall(normalised)
    }
    classes = [
        name
        for name in attributes.get("class", "").split()
        if not name.startswith(_MODIFIER_PREFIXES)
    ]
    # Ignore heading ids: they repeat the heading text rather than describe its role in the page.
    names = (
        classes if re.fullmatch("h[1-6]", tag) else [*classes, attributes.get("id", "")]
    )
    words = set(_NAME_WORD_PATTERN.findall(" ".join(names)))
    is_boilerplate = tag not in ("html", "body", "main") and bool(
        tag in _BOILERPLATE_TAGS
        or attributes.get("role") in _BOILERPLATE_ROLES
        or words & _BOILERPLATE_WORDS
        or "hidden" in attributes
        or _HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
    )
    if tag in ("article", "main") or attributes.get("role") in ("article", "main"):
        bonus = _ARTICLE_TAG_BONUS
    else:
        bonus = _ARTICLE_WORD_BONUS if words & _ARTICLE_WORDS else 1.0
    generalised_classes = sorted(
        {"-".join(re.findall(r"\b[a-z_]+\b", name)) for name in classes} - {""}
    )
    exact_step = ".".join([tag, *sorted(classes)])
    if exact_step in _NON_SEMANTIC_TAGS and attributes.get("id"):
        exact_step += f"#{attributes['id']}"
    is_header = tag == "header" or "header" in words
    return _ElementTraits(
        ".".join([tag, *generalised_classes]),
        exact_step,
        is_boilerplate,
        is_header,
        bonus,
    )


@dataclass(slots=True, eq=False)
class Element:
    """A block-level element. ``steps`` holds the traits of each element on the path to it."""

    tag: str
    parent: "Element | None"
    steps: tuple[_ElementTraits, ...]
    is_furniture: bool = False
    bonus: float = 1.0
    article: "Element | None" = None
    weight: float = 0.0
    links: int = 0
    has_headline: bool = False

    @property
    def path(self) -> str:
        """The generalised path shared across a host's pages, e.g. ``div.page/article.post``."""
        return "/".join(traits.step for traits in self.steps)

    @property
    def exact_path(self) -> str:
        """The path with digits preserved and ids as a class fallback, e.g. ``div#page/div.col-8``."""
        return "/".join(traits.exact_step for traits in self.steps)

    @property
    def score(self) -> float:
        """The main content score, based on non-link text length discounted by nesting depth."""
        has_headline = self.has_headline and self.parent is not None
        return self.weight * self.bonus * (_HEADLINE_BONUS if has_headline else 1.0)

    @property
    def decay(self) -> float:
        """The fraction of this element's weight propagated to its parent."""
        if self.article or self.tag not in _CONTAINER_TAGS:
            return 1.0
        return _ARTICLE_DECAY if self.tag == "article" else _DECAY


class Page:
    """A parsed HTML page. Parsing runs in linear time and tolerates unclosed and unmatched tags."""

    def __init__(self, markup: str | None) -> None:
        root = Element("body", None, ())
        self._elements, self._blocks = [root], []
        self._open, self._depths = [("", root)], Counter()
        self._pieces, self._unlinked = [], 0
        self._parse(markup or "")
        self._weigh()

    def containers(self) -> list[Element]:
        """Return the candidate article containers in document order."""
        return [
            element
            for element in self._elements
            if element.weight and element.tag in _CONTAINER_TAGS
        ]

    def parts_of_article(self, selected: Element) -> list[Element]:
        """Return ``selected`` and same-path containers that continue the article, e.g. after an ad."""
        candidates, path = self.containers(), selected.exact_path
        # Without a class or id, the same path could also match a welcome message or legal notice.
        if selected.steps and selected.steps[-1].exact_step in _NON_SEMANTIC_TAGS:
            siblings = [
                element for element in candidates if element.parent is selected.parent
            ]
            candidates = [selected] if selected.has_headline else siblings
        return [element for element in candidates if element.exact_path == path]

    def text_of(self, containers: list[Element]) -> str:
        """Concatenate the containers' text blocks in document order, excluding boilerplate."""
        included = set(containers)
        for element in self._elements:
            if element.parent in included and not element.is_furniture:
                included.add(element)
        return " ".join(text for owner, text, _ in self._blocks if owner in included)

    def _parse(self, markup: str) -> None:
        position = 0
        for match in _MARKUP_PATTERN.finditer(markup):
            if match.start() > position:
                self._add_text(markup[position : match.start()])
            position = match.end()
            tag = (match["tag"] or "").lower()
            if tag == "br":
                self._add_text(" ")
            elif match["end"]:
                self._close(tag)
            elif tag and tag not in ("html", "head", "body"):
                self._begin(tag, match["attributes"])
        self._add_text(markup[position:])
        self._end_block()

    def _add_text(self, text: str) -> None:
        if self._open[-1][1].tag not in _INLINE_TAGS:
            if "&" in text:
                text = html.unescape(_LONG_CHAR_REF_PATTERN.sub(r"&#\1", text))
            self._pieces.append(text)
            self._unlinked += 0 if self._depths["a"] else len(text.strip(_SEPARATORS))

    def _end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            owner = self._open[-1][1]
            self._blocks.append(
                (
                    owner.parent if owner.tag in _INLINE_TAGS else owner,
                    text,
                    self._unlinked,
                )
            )
        self._pieces, self._unlinked = [], 0

    def _begin(self, tag: str, attributes: str) -> None:
        if tag not in _INLINE_TAGS:
            self._end_block()
            if tag not in _VOID_TAGS and tag not in ("button", "select", "svg"):
                self._close("p")
        if tag == "tr" and self._open[-1][1].tag in ("td", "th"):
            self._close(self._open[-1][1].tag)
        if tag == "a" or (
            tag in _IMPLICITLY_CLOSED_TAGS and self._open[-1][1].tag == tag
        ):
            self._close(tag)
        if tag in _VOID_TAGS or (
            attributes.endswith("/") and (tag == "svg" or self._depths["svg"])
        ):
            return
        element = self._open[-1][1]
        traits = _classify_element(tag, attributes)
        element.links += tag == "a"
        # An inline element needs its own node only when its text must be excluded as boilerplate.
        if tag not in _INLINE_TAGS or traits.is_furniture:
            article = element if element.tag == "article" else element.article
            # Attach a headline to its article even when it is nested in a header.
            parent = (
                article
                if article and tag == "h1" and element.steps[-1].is_header
                else element
            )
            steps = (*parent.steps, traits)[-_MAX_PATH_DEPTH:]
            element = Element(
                tag, parent, steps, traits.is_furniture, traits.bonus, article
            )
            self._elements.append(element)
        self._open.append((tag, element))
        self._depths[tag] += 1

    def _close(self, tag: str) -> None:
        if tag not in _INLINE_TAGS:
            self._end_block()
        while self._depths[tag]:
            if self._open[-1][0] not in _INLINE_TAGS:
                if tag in _INLINE_TAGS:
                    return
                self._end_block()
            closed_tag, _ = self._open.pop()
            self._depths[closed_tag] -= 1
            if closed_tag == tag:
                return

    def _weigh(self) -> None:
        descendants = self._elements[1:]
        # A div or form around <main> or an article's headline is a layout wrapper, whatever its name.
        content_node = next(
            (
                e
                for e in descendants
                if e.tag == "main" or (e.tag == "h1" and e.article)
            ),
            None,
        )
        while content_node := content_node and content_node.parent:
            content_node.is_furniture &= content_node.tag not in ("div", "form")
        for element in descendants:
            element.is_furniture |= element.parent.is_furniture
        for owner, _, non_link_chars in self._blocks:
            if not owner.is_furniture:
                owner.weight += non_link_chars
                owner.has_headline |= owner.tag == "h1"
        for element in reversed(descendants):
            element.parent.weight += element.weight * element.decay
            element.parent.links += element.links
            element.parent.has_headline |= element.has_headline
            is_menu = element.links >= _MENU_LINKS and not (
                element.weight or element.article
            )
            element.is_furniture |= is_menu
