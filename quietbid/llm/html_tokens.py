"""Tokenize HTML into tags and text runs. Accepts any input and runs in linear time.

Text is dropped from scripts, styles and elements whose markup identifies them as boilerplate, such as
menus, ads and comment threads. Each boilerplate element is replaced by a single placeholder tag token.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass
from typing import NamedTuple

# Tag names grouped by role.
_CODE_TAG_PATTERN = "script|style|title|textarea|noscript|template|iframe"
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark q s samp small span strike strong "
    "sub sup time tt u var wbr".split()
)
PROSE_TAGS = frozenset("blockquote br h1 h2 h3 h4 h5 h6 p pre".split())
LIST_TAGS = frozenset(
    "caption dd dl dt figcaption figure hr li ol table tbody td th thead tr ul".split()
)
LAYOUT_TAGS = frozenset("article body div head html main section".split())
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header label menu nav select svg".split()
)
_IMPLICITLY_CLOSED_TAGS = frozenset("dd dt li option td th tr".split())
_KNOWN_TAGS = INLINE_TAGS | PROSE_TAGS | LIST_TAGS | LAYOUT_TAGS

# Patterns matched against lowercased class names, ids and roles.
_BOILERPLATE_HINT_PATTERN = re.compile(
    r"(?<![a-z])(?:ads?|advert\w*|adsense|banner|breadcrumbs?|comments?|commentlist|complementary|consent|contentinfo"
    r"|cookies?|copyright|dialog|disclaimer|footer|gdpr|header|masthead|menu|modal|nav|navbar|navigation|newsletter"
    r"|notice|pager|pagination|popup|promo|related|repl(?:y|ies)|share|sharing|side|sidebar|signup|social"
    r"|sponsor\w*|subscribe|toolbar|topbar|widget)(?![a-z])"
)
_CONTENT_HINT_PATTERN = re.compile(
    r"(?<![a-z])(?:article|content|entry|main|post|story)(?![a-z])"
)
_STATE_CLASS_PATTERN = re.compile(
    r"(?<!\S)(?:(?:has|no|with|without|tag|category)[-_]\S*|comments-(?:open|closed))"
)

# Log-odds boost for the tokens of an element that is marked up as main content.
ARTICLE_CLAIM = 8.0
_MAIN_CLAIM = 4.0
_HINTED_CLAIM = 2.0
_CONTENT_TAG_SCORES = {"article": ARTICLE_CLAIM, "main": _MAIN_CLAIM}
# Text density multiplier for an element that has the headline as a direct child.
_HEADLINE_BONUS = 4

_ATTRIBUTE_LIST_PATTERN = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+"""
_MARKUP_PATTERN = re.compile(
    rf"<(?:!--.*?(?:-->|\Z)|[!?][^>]*+>?|(?P<code>{_CODE_TAG_PATTERN})(?![^\s/>]){_ATTRIBUTE_LIST_PATTERN}(?<!/)>.*?(?:</(?P=code)\s*>|\Z)"
    rf"|(?P<closing>/?)(?P<name>[a-z][^\s/>]*+)(?P<attributes>{_ATTRIBUTE_LIST_PATTERN})>?)",
    re.ASCII | re.DOTALL | re.IGNORECASE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_CAMEL_CASE_BOUNDARY = re.compile("(?<=[a-z])(?=[A-Z])")

FURNITURE_TOKEN = "<furniture>"
LINK_WORDS = "words in a"


class Token(NamedTuple):
    """A tag (``words`` is None) or a text run. A tag's ``text`` is a space if it separates blocks."""

    feature: str
    words: int | None
    text: str

    @property
    def ends_block(self) -> bool:
        return self.words is None and self.text == " "


class Region(NamedTuple):
    """A token span from ``start`` to ``end`` that the markup identifies as main content."""

    claim: float
    words: int
    start: int
    end: int
    has_headline: bool


@dataclass(slots=True)
class _Element:
    name: str
    block: str = "body"
    is_link: bool = False
    in_article: bool = False
    furniture: str | None = None
    claim: float = 0.0
    start: int = 0
    words_before: int = 0
    # The two nearest layout ancestors, innermost first. Each accumulates a density score from its paragraphs.
    containers: tuple[_Element, ...] = ()
    density: float = 0.0
    is_headed: bool = False


class Page:
    """A parsed page, with its ``tokens`` and its ``marked`` main content region if a plausible one exists.

    ``densest`` is the token range of the element with the highest text density, extended back to the preceding headline.
    """

    def __init__(self, source: str) -> None:
        self._wrappers: set[int] = set()
        self._read(source)
        if self._wrappers and not self.marked:
            self._read(source)

    def _read(self, source: str) -> None:
        self.tokens: list[Token] = []
        self._open, self._open_names = [_Element("")], Counter()
        self._regions: list[Region] = []
        self.densest, self._greatest_density = range(len(source)), 0.0
        self._words, self._last_headline, self._hinted_at, position = 0, -1, {}, 0
        for markup in _MARKUP_PATTERN.finditer(source):
            self._text(source[position : markup.start()])
            position = markup.end()
            if markup["closing"]:
                self._close(markup["name"].lower())
            elif markup["name"]:
                self._start(markup["name"].lower(), markup["attributes"], position)
        self._text(source[position:])
        while self._open:
            self._pop()
        candidates = (
            region
            for region in self._regions
            if region.has_headline or 4 * region.words >= self._words > 0
        )
        self.marked: Region | None = max(candidates, default=None)

    def _text(self, text: str) -> None:
        parent = self._open[-1]
        if text and not parent.furniture:
            text = _decode_entities(text)
            n_words = len(text.split())
            if n_words and not parent.is_link:
                self._words += n_words
                for distance, container in enumerate(parent.containers, 1):
                    container.density += n_words / distance
            self.tokens.append(
                Token(
                    LINK_WORDS if parent.is_link else f"words in {parent.block}",
                    n_words,
                    text,
                )
            )

    def _start(self, name: str, attributes: str, position: int) -> None:
        is_block = name not in INLINE_TAGS
        if is_block and name in _KNOWN_TAGS and name != "br" and self._open_names["p"]:
            self._close("p")
        if (
            name in _IMPLICITLY_CLOSED_TAGS
            and self._open[-1].block == name
            or name == "a"
        ):
            self._close(name)

        parent = self._open[-1]
        hints, is_hidden = (
            _parse_attribute_hints(attributes)
            if attributes and name not in ("html", "body")
            else ("", False)
        )
        boilerplate_reason = self._furniture(name, parent, hints, position) or (
            "hidden" if is_hidden else None
        )
        if name in _CONTENT_TAG_SCORES and boilerplate_reason == "wrapper":
            self._wrappers.update(self._hinted_at.values())
            self._hinted_at.clear()
        if not boilerplate_reason:
            self._tag(name)
        elif not parent.furniture:
            self.tokens.append(Token(FURNITURE_TOKEN, None, " " * is_block))
        if name in _VOID_TAGS or attributes.endswith("/") and name not in _KNOWN_TAGS:
            return

        content_score = _CONTENT_TAG_SCORES.get(name) or (
            _HINTED_CLAIM
            if name in LAYOUT_TAGS and _CONTENT_HINT_PATTERN.search(hints)
            else 0.0
        )
        block = name if is_block and name in _KNOWN_TAGS else parent.block
        flags = parent.is_link or name == "a", parent.in_article or name == "article"
        in_container = is_block and (
            parent.name in LAYOUT_TAGS or parent.name in ("td", "")
        )
        containers = (
            (parent, *parent.containers[:1]) if in_container else parent.containers
        )
        self._open.append(
            _Element(
                name,
                block,
                *flags,
                boilerplate_reason,
                content_score,
                len(self.tokens),
                self._words,
                containers,
            )
        )
        self._open_names[name] += 1
        if name == "h1" and not boilerplate_reason:
            self._last_headline = len(self.tokens)
            parent.is_headed = True

    def _furniture(
        self, name: str, parent: _Element, hints: str, position: int
    ) -> str | None:
        """Return the reason an element is classified as boilerplate, or None if it is not.

        A form or an element with a boilerplate class may wrap the whole page. Wrappers around an ``article`` or
        ``main`` element are recorded, then exempted in a second pass if the first finds no main content.
        """
        if name == "h1" and parent.in_article and parent.furniture == "header":
            return None
        hint = (
            _BOILERPLATE_HINT_PATTERN.search(hints)
            if hints and name != "main"
            else None
        )
        if (
            hint
            and hint[0].startswith(("comment", "repl", "related"))
            or name == "article"
            and parent.in_article
        ):
            return "other articles"
        if name in _BOILERPLATE_TAGS and name != "form":
            return "nested" if parent.furniture else name
        if (hint or name == "form") and position not in self._wrappers:
            self._hinted_at[len(self._open)] = position
            return parent.furniture or "wrapper"
        return parent.furniture

    def _close(self, name: str) -> None:
        closed = self._open[-1]
        if self._open_names[name]:
            while (closed := self._pop()).name != name:
                pass
        elif name in INLINE_TAGS:
            return
        if not closed.furniture:
            self._tag(name)

    def _pop(self) -> _Element:
        element = self._open.pop()
        self._open_names[element.name] -= 1
        self._hinted_at.pop(len(self._open), None)
        if element.claim and not element.furniture:
            n_words = self._words - element.words_before
            has_headline = self._last_headline >= element.start
            self._regions.append(
                Region(
                    element.claim,
                    n_words,
                    element.start,
                    len(self.tokens),
                    has_headline,
                )
            )
        if (
            density := element.density * (_HEADLINE_BONUS if element.is_headed else 1)
        ) > self._greatest_density:
            start = (
                self._last_headline
                if 0 <= self._last_headline < element.start
                else element.start
            )
            self.densest, self._greatest_density = (
                range(start, len(self.tokens)),
                density,
            )
        return element

    def _tag(self, name: str) -> None:
        self.tokens.append(
            Token(
                f"<{name if name in _KNOWN_TAGS else 'other'}>",
                None,
                "" if name in INLINE_TAGS else " ",
            )
        )


def _parse_attribute_hints(attributes: str) -> tuple[str, bool]:
    """Return an element's normalized class, id, role and itemprop values, and whether it is hidden."""
    values = {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    hints = " ".join(
        values[key] for key in ("class", "id", "role", "itemprop") if key in values
    )
    is_hidden = "hidden" in values or "display:none" in values.get("style", "").replace(
        " ", ""
    )
    return (
        _STATE_CLASS_PATTERN.sub("", _CAMEL_CASE_BOUNDARY.sub("-", hints).lower()),
        is_hidden,
    )


def _decode_entities(text: str) -> str:
    # Python rejects integer strings with thousands of digits, and a valid code point needs at most seven.
    return html.unescape(re.sub(r"&#\d{100,};?", "�", text)) if "&" in text else text
