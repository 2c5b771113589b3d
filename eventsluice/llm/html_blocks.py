"""Parse a web page into flat text blocks, each with its containing element and that element's boilerplate hint."""

import re
from dataclasses import dataclass, field
from enum import IntEnum
from html import unescape
from itertools import filterfalse

# Elements that end a text block; all others are inline.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body button caption center dd details dialog div dl dt fieldset figcaption "
    "figure footer form h1 h2 h3 h4 h5 h6 header hgroup label legend li main menu nav ol p pre section summary table "
    "tbody td tfoot th thead tr ul".split()
)
# Elements with no content, and elements implicitly closed by another start tag of the same type.
_VOID_TAGS = frozenset(
    "area base col embed img input link meta param source track wbr".split()
)
_OPTIONAL_END_TAGS = frozenset("p li dd dt td th tr".split())
# Tags and class, id or role keywords that indicate article content, boilerplate, or possibly either.
_ARTICLE_TAGS = frozenset("article main".split())
_BOILERPLATE_TAGS = frozenset("aside button dialog footer form label menu nav".split())
_ARTICLE_KEYWORDS = frozenset("article content entry main post story".split())
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads adsbygoogle adv advert adverts advertisement advertising banner breadcrumb breadcrumbs byline comment "
    "comments complementary consent contentinfo cookie cookies copyright dialog foot footer gdpr login masthead menu "
    "modal nav navbar navigation newsletter notice pager pagination popup promo share sharing sidebar signup sponsor "
    "sponsored subscribe toolbar topbar".split()
)
_AMBIGUOUS_KEYWORDS = frozenset(
    "alert aside disclaimer discussion header legal meta rail recommended related replies reply responses search side "
    "social tags teaser widget".split()
)

_ATTRIBUTES = r"""(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+"""
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|title|noscript|template|textarea|select|svg|iframe)(?=[\s/>])"
    rf"(?:{_ATTRIBUTES}(?<=/)>|.*?(?:</\1\s*>|\Z))"
    rf"|<(/?)([a-z][^\s/>]*+)({_ATTRIBUTES})(?:>|\Z)"
    r"|<[!?/][^>]*+>?",
    re.DOTALL | re.IGNORECASE,
)
_NAME_ATTRIBUTE = re.compile(
    r"""(?<![\w-])(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S+))""",
    re.IGNORECASE,
)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Prefixes of names that describe an element's features or topic rather than its role.
_MODIFIER_PREFIX = re.compile(r"(?:has|with|no|tag|category)[-_]")
_HIDDEN_ATTRIBUTE = re.compile(
    r"""\shidden(?:[\s=]|$)|aria-hidden\s*=\s*["']?true|display\s*:\s*none""",
    re.IGNORECASE,
)


class BoilerplateHint(IntEnum):
    """How strongly an element's markup suggests that it is boilerplate."""

    NONE = 0
    DOUBTFUL_NAME = 1
    FURNITURE_NAME = 2
    FURNITURE_TAG = 3


@dataclass(slots=True)
class _TextBuffer:
    parts: list[str] = field(default_factory=list)
    linked_words: int = 0


@dataclass(slots=True, eq=False)
class Element:
    """A block element, or an inline element whose markup identifies it as boilerplate."""

    tag: str
    parent: "Element | None"
    hint: BoilerplateHint = BoilerplateHint.NONE
    is_article: bool = False
    interrupted: _TextBuffer | None = None
    """For an inline element, the enclosing text buffer, which is restored when the element closes."""
    n_nested: int = 0


@dataclass(slots=True)
class Block:
    text: str
    element: Element
    words: int
    linked_words: int


class Page:
    """A parsed page, with ``blocks`` in order and ``elements`` in pre-order. Accepts any string, even invalid HTML."""

    def __init__(self, html: str):
        self._current = Element("", None)
        self.elements, self.blocks = [self._current], []
        self._open: dict[str, int] = {}
        self._text, self._link_in = _TextBuffer(), None
        position = 0
        for match in _MARKUP.finditer(html):
            if match.start() > position:
                self._add_text(html[position : match.start()])
            position = match.end()
            if match[3]:
                self._read_tag(match[3].lower(), bool(match[2]), match[4])
        self._add_text(html[position:])
        while self._current.parent:
            self._leave()
        self._end_block()

    def _add_text(self, text: str) -> None:
        self._text.parts.append(unescape(text))
        if self._link_in:
            self._text.linked_words += len(text.split())

    def _read_tag(self, tag: str, is_end_tag: bool, attributes: str) -> None:
        if tag == "br":
            self._text.parts.append(" ")
        elif tag == "hr":
            self._end_block()
        elif tag not in _BLOCK_TAGS:
            self._read_inline_tag(tag, is_end_tag, attributes)
        elif is_end_tag:
            self._end_block()
            self._close(tag)
        else:
            self._end_block()
            self._close("p")
            if self._current.tag == tag and tag in _OPTIONAL_END_TAGS:
                self._close(tag)
            self._enter(
                Element(tag, self._current, *_classify_element(tag, attributes))
            )

    def _read_inline_tag(self, tag: str, is_end_tag: bool, attributes: str) -> None:
        current = self._current
        if current.tag == tag and is_end_tag and not current.n_nested:
            self._leave()
        elif current.tag == tag:
            current.n_nested += -1 if is_end_tag else 1
        elif (attributes or "-" in tag) and not (
            is_end_tag or tag in _VOID_TAGS or attributes.endswith("/")
        ):
            hint, _ = _classify_element(tag, attributes)
            if hint >= BoilerplateHint.FURNITURE_NAME:
                self._enter(Element(tag, current, hint, interrupted=self._text))
                self._text = _TextBuffer()
        if tag == "a":
            self._link_in = (
                self._current
                if not is_end_tag and "href" in attributes.lower()
                else None
            )

    def _enter(self, element: Element) -> None:
        self._current = element
        self.elements.append(element)
        self._open[element.tag] = self._open.get(element.tag, 0) + 1

    def _leave(self) -> str:
        self._end_block()
        closed_element, self._current = self._current, self._current.parent
        self._open[closed_element.tag] -= 1
        self._text = closed_element.interrupted or self._text
        if self._link_in is closed_element:
            self._link_in = None
        return closed_element.tag

    def _close(self, tag: str) -> None:
        closed_tag = None
        while self._open.get(tag) and closed_tag != tag:
            closed_tag = self._leave()

    def _end_block(self) -> None:
        if self._text.parts:
            if words := "".join(self._text.parts).split():
                linked_words = min(self._text.linked_words, len(words))
                self.blocks.append(
                    Block(" ".join(words), self._current, len(words), linked_words)
                )
            self._text = _TextBuffer()


def _classify_element(tag: str, attributes: str) -> tuple[BoilerplateHint, bool]:
    """Return an element's boilerplate hint and article flag. Custom element tags are matched like class names."""
    if tag in ("html", "body"):
        return BoilerplateHint.NONE, False
    if tag in _BOILERPLATE_TAGS or _HIDDEN_ATTRIBUTE.search(attributes):
        return BoilerplateHint.FURNITURE_TAG, False
    hint = BoilerplateHint.NONE
    is_article = tag in _ARTICLE_TAGS
    has_article_name = False
    names = [
        name
        for value in _NAME_ATTRIBUTE.findall(attributes)
        for name in "".join(value).split()
    ]
    for name in filterfalse(
        _MODIFIER_PREFIX.match, names if is_article else [tag, *names]
    ):
        words = {word.lower() for word in _NAME_WORD.findall(name)}
        if words & _BOILERPLATE_KEYWORDS:
            hint = BoilerplateHint.FURNITURE_NAME
        elif words & _AMBIGUOUS_KEYWORDS:
            hint = max(hint, BoilerplateHint.DOUBTFUL_NAME)
        else:
            has_article_name |= bool(words & _ARTICLE_KEYWORDS)
    if has_article_name:
        return min(hint, BoilerplateHint.DOUBTFUL_NAME), True
    return hint, is_article and hint < BoilerplateHint.FURNITURE_NAME
