"""Tokenize HTML into block-level tags and text blocks for template inference.

A token's *role* is a hash that includes its DOM path, so the same tag or phrase in two parts of a page gives
two distinct tokens. The output is always well nested, even for malformed markup.
"""

from __future__ import annotations

import re
from collections import Counter
from html import unescape
from typing import NamedTuple

import xxhash

OPEN, CLOSE, TEXT = "open", "close", "text"

# Boilerplate match levels: whether some or all of the words in an element's name are boilerplate keywords.
PARTLY, WHOLLY = 1, 2

# HTML element categories: block-level, void (no end tag) and raw text (content is not parsed as markup).
HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_BLOCK_TAGS = HEADING_TAGS | set(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form header hgroup legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = set(
    "area base body br col embed head hr html img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = "iframe noembed noframes noscript script style textarea title".split()

# Open elements that each start tag implicitly closes, in addition to <p>.
_CELL_TAGS = {"td", "th"}
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": _CELL_TAGS,
    "th": _CELL_TAGS,
    "tr": _CELL_TAGS | {"tr"},
}

# Elements that are never article content, and keywords in a class, id or ARIA role that suggest boilerplate.
_BOILERPLATE_TAGS = set(
    "aside audio button canvas dialog footer form label menu nav object select svg template video".split()
)
_BOILERPLATE_KEYWORDS = set(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies discussion footer masthead menu modal nav navbar navigation newsletter notice "
    "pagination popup promo related replies reply share sidebar social sponsor sponsored subscribe widget".split()
)
# Class name prefixes that describe an element's context or topic, as in "has-sidebar" or "tag-social".
_MODIFIER_WORDS = {"category", "has", "no", "tag", "with"}

_MARKUP_PATTERN = re.compile(
    r"<!--(?:-?>|.*?(?:-->|\Z))"
    rf"|<(?P<raw>{'|'.join(_RAW_TEXT_TAGS)})(?=[\s/>])[^>]*+(?:(?<=/)>|.*?(?:</(?P=raw)\s*>|\Z))"
    r"""|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*"[^"]*+"|=\s*'[^']*+'|=)*+)(?:>|\Z)"""
    r"|<[!?/][^>]*+(?:>|\Z)",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#0*(\d{1,8})\d*")


class Token(NamedTuple):
    role: int
    kind: str
    tag: str
    # Text blocks only: the text and its prose length, which is the number of characters outside links.
    text: str = ""
    prose: int = 0
    # Start tags only: the boilerplate match level of the element's name (0, PARTLY or WHOLLY).
    named: int = 0


class _Element(NamedTuple):
    tag: str
    role: int
    block: str
    aside: bool
    # An inline element with a boilerplate name suppresses its own text, but not that of nested blocks.
    muted: bool = False


def tokenize(html: str) -> list[Token]:
    """Return a page's tokens wrapped in a ``body`` element, skipping text in hidden or boilerplate elements."""
    tokenizer, position = _PageTokenizer(), 0
    for match in _MARKUP_PATTERN.finditer(html):
        if match.start() > position:
            tokenizer.add_text(html[position : match.start()])
        position = match.end()
        closing_slash, tag, attributes = match.group("end", "tag", "attributes")
        if tag and closing_slash:
            tokenizer.close(tag.lower())
        elif tag:
            tokenizer.open(tag.lower(), attributes)
    tokenizer.add_text(html[position:])
    return tokenizer.finish()


class _PageTokenizer:
    def __init__(self) -> None:
        self.tokens = [Token(0, OPEN, "body")]
        self.elements = [_Element("body", 0, "body", False)]
        self.open_tags: Counter[str] = Counter()
        self.pieces: list[str] = []
        self.linked = 0

    def add_text(self, raw_text: str) -> None:
        if self.elements[-1].aside or self.elements[-1].muted:
            return
        text = (
            unescape(_OVERLONG_CHAR_REF_PATTERN.sub(r"&#\1", raw_text))
            if "&" in raw_text
            else raw_text
        )
        self.pieces.append(text)
        if self.open_tags["a"]:
            self.linked += len(text) + 1

    def open(self, tag: str, attributes: str) -> None:
        if (
            tag in _VOID_TAGS
            or tag not in _BLOCK_TAGS
            and tag != "a"
            and attributes.endswith("/")
        ):
            self.add_text(" " * (tag in ("br", "hr")))
            return
        if tag == "a":
            self.close(tag)
        name, is_hidden, boilerplate_level = (
            _parse_attributes(attributes) if attributes else ("", False, 0)
        )
        if tag in _BLOCK_TAGS:
            self._end_block()
            while (
                block_tag := self.elements[-1].block
            ) == "p" or block_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self.close(block_tag)
        parent = self.elements[-1]
        is_banner = tag == "header" and not (
            self.open_tags["article"] or self.open_tags["main"]
        )
        is_excluded = tag != "main" and (
            parent.aside or is_hidden or is_banner or tag in _BOILERPLATE_TAGS
        )
        if tag in _BLOCK_TAGS:
            self.elements.append(
                _Element(
                    tag, _hash_role(parent.role, f"<{tag} {name}"), tag, is_excluded
                )
            )
            self.tokens.append(
                Token(self.elements[-1].role, OPEN, tag, named=boilerplate_level)
            )
        else:
            self.elements.append(
                _Element(
                    tag,
                    parent.role,
                    parent.block,
                    is_excluded,
                    parent.muted or boilerplate_level > 0,
                )
            )
        self.open_tags[tag] += 1

    def close(self, tag: str) -> None:
        """Close the innermost ``tag`` element and its open descendants. An inline end tag never closes a block."""
        if tag in _BLOCK_TAGS:
            self._end_block()
        while self.open_tags[tag] and (
            tag in _BLOCK_TAGS or self.elements[-1].tag not in _BLOCK_TAGS
        ):
            if self._pop() == tag:
                break

    def finish(self) -> list[Token]:
        self._end_block()
        while self.elements:
            self._pop()
        return self.tokens

    def _pop(self) -> str:
        element = self.elements.pop()
        self.open_tags[element.tag] -= 1
        if element.tag == element.block:
            self.tokens.append(Token(~element.role, CLOSE, element.tag))
        return element.tag

    def _end_block(self) -> None:
        if text := " ".join("".join(self.pieces).split()):
            element = self.elements[-1]
            prose_length = max(0, len(text) - self.linked)
            self.tokens.append(
                Token(
                    _hash_role(element.role, text),
                    TEXT,
                    element.block,
                    text,
                    prose_length,
                )
            )
        self.pieces, self.linked = [], 0


def _hash_role(parent_role: int, text: str) -> int:
    return xxhash.xxh64_intdigest(text.encode(), parent_role) >> 1


def _parse_attributes(attributes: str) -> tuple[str, bool, int]:
    """Return an element's name (first class or id, without digits), whether it is hidden, and its boilerplate level."""
    values = {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    names = [
        name for key in ("class", "id", "role") for name in values.get(key, "").split()
    ]
    tokenized_names = [
        words
        for name in names
        if (words := [word.lower() for word in _NAME_WORD_PATTERN.findall(name)])
    ]
    is_hidden = (
        "hidden" in values
        or values.get("aria-hidden") == "true"
        or _HIDDEN_STYLE_PATTERN.search(values.get("style", ""))
    )
    boilerplate_names = [
        words
        for words in tokenized_names
        if words[0] not in _MODIFIER_WORDS
        and not _BOILERPLATE_KEYWORDS.isdisjoint(words)
    ]
    boilerplate_level = max(
        (
            WHOLLY if _BOILERPLATE_KEYWORDS.issuperset(words) else PARTLY
            for words in boilerplate_names
        ),
        default=0,
    )
    return (
        "-".join(tokenized_names[0]) if tokenized_names else "",
        bool(is_hidden),
        boilerplate_level,
    )
