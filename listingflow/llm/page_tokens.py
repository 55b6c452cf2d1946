"""Tokenize a web page into a stream of words, with a tag token at the start and end of each text block.

Ads, menus and reader comments often differ on every page, so duplicate detection cannot find them. Anything the markup
identifies as boilerplate is therefore removed here. Malformed HTML is parsed much as a browser would, in linear time.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from html import unescape
from typing import NamedTuple

# Prefix for tag tokens. Python treats it as whitespace, so no word contains it, but the stream splitter does not.
TAG_MARKER = "\x1f"

# Tags grouped by HTML parsing behavior.
_RAW_TEXT_TAGS = "script style title textarea noscript iframe noembed noframes".split()
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_BLOCK_TAGS = set(
    "address article aside blockquote body br caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table tbody "
    "td tfoot th thead tr ul".split()
)
_HEADING_TAGS = "h1 h2 h3 h4 h5 h6".split()
_IMPLIED_END_TAGS = {
    "li": "li",
    "dt": "dt dd",
    "dd": "dt dd",
    "td": "td th",
    "th": "td th",
    "tr": "td th tr",
}
_IMPLIED_END_TAGS |= dict.fromkeys(_HEADING_TAGS, " ".join(_HEADING_TAGS))
_NON_NESTING_TAGS = {"a", "button", "select"}

# Tags, ARIA roles and class or id keywords that indicate boilerplate.
_BOILERPLATE_TAGS = set(
    "aside audio button canvas dialog footer label menu nav object select svg template video".split()
)
_BOILERPLATE_ROLES = set(
    "alert alertdialog banner complementary contentinfo dialog form menu navigation search".split()
)
_BOILERPLATE_KEYWORDS = set(
    "ad ads adsbygoogle advert advertisement advertising adverts banner breadcrumb breadcrumbs comment commentlist "
    "comments consent cookie cookies copyright disqus footer gdpr login masthead menu modal nav navbar navigation "
    "newsletter notice pager pagination popup promo related replies reply share sharing sidebar signup social sponsor "
    "sponsored subscribe toolbar topbar widget".split()
)
# A class with one of these words is a modifier, as in 'has-sidebar' or 'tag-cookies', and does not indicate boilerplate.
_MODIFIER_KEYWORDS = {"category", "has", "no", "tag", "with", "without"}

_MARKUP_PATTERN = re.compile(
    rf"<(?:!--.*?(?:(?<=--)>|\Z)|(?:[!?]|/(?![a-z]))[^>]*+>?"
    rf"|({'|'.join(_RAW_TEXT_TAGS)})(?=[\s/>])(?:[^>]*+(?<=/)>|.*?(?:</\1\b[^>]*+>?|\Z))"
    r"""|(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?)""",
    re.ASCII | re.DOTALL | re.IGNORECASE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)
# Python rejects integers with thousands of digits; eight digits are enough to detect an out-of-range code point.
_LONG_CHAR_REF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")

_ANYWHERE, _MAIN, _ARTICLE = range(3)
_MAX_LINK_SHARE = 0.8
_MIN_ARTICLE_SHARE = 0.25


class _Element(NamedTuple):
    """An open element and the state it inherits from its ancestors.

    ``suspect`` identifies the innermost suspected boilerplate element, and ``region`` the one that opened its ``scope``.
    """

    name: str = ""
    block_depth: int = 0
    is_furniture: bool = False
    suspect: int = 0
    scope: int = _ANYWHERE
    in_link: bool = False
    in_headline: bool = False
    region: int = 0


class _Fragment(NamedTuple):
    """A span of text or a tag token, with its enclosing element."""

    text: str
    is_tag: bool
    element: _Element


def _declared(name: str, attributes: str, scope: int) -> tuple[str, bool, bool, int]:
    """Classify a start tag, returning (token, is boilerplate, is suspected boilerplate, content scope)."""
    attrs = {
        key.lower(): value.strip("\"'")
        for key, value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    role = attrs.get("role", "").lower()
    classes = attrs.get("class", "").split()
    style = attrs.get("style", "").replace(" ", "").lower()
    is_hidden = (
        "hidden" in attrs or "display:none" in style or "visibility:hidden" in style
    )
    keywords = {name} & {"form", "header"}
    for label in (*classes, attrs.get("id", "")):
        parts = {
            part.lower() for part in re.findall("[A-Z]?[a-z]+|[A-Z]+(?![a-z])", label)
        }
        keywords |= (
            set()
            if parts & _MODIFIER_KEYWORDS or name in ("html", "body", "main")
            else parts
        )
    is_suspect = (
        bool(keywords & _BOILERPLATE_KEYWORDS)
        or "form" in keywords
        or "header" in keywords
        and scope == _ANYWHERE
    )
    if "article" in (name, role) or attrs.get("itemprop") == "articleBody":
        scope = _ARTICLE
    elif "main" in (name, role):
        scope = max(scope, _MAIN)
    token = f" {TAG_MARKER}{'.'.join((name, *classes[:1]))} "
    return (
        token,
        is_hidden or name in _BOILERPLATE_TAGS or role in _BOILERPLATE_ROLES,
        is_suspect,
        scope,
    )


class PageTokenizer:
    """Converts HTML pages to token streams. Parsed start tags are cached, since a site reuses them across its pages."""

    def __init__(self) -> None:
        self._declared = lru_cache(maxsize=4_096)(_declared)

    def tokens(self, html: str) -> tuple[str, bool]:
        """Return the space-separated tokens and whether the markup identifies them as the main content."""
        self._open, self._open_names, self._pieces = [_Element()], Counter(), []
        self._outer_suspects, self._cleared, self._has_headline = [0], {0}, [False]
        html = html.removeprefix("\N{BYTE ORDER MARK}")
        position = 0
        for match in _MARKUP_PATTERN.finditer(html):
            self._text(html[position : match.start()])
            position, (_, is_end, name, attributes) = match.end(), match.groups()
            if is_end:
                self._end(name.lower())
            elif name:
                self._start(name.lower(), attributes)
        self._text(html[position:])
        return _build_token_stream(
            [
                fragment
                for fragment in self._pieces
                if fragment.is_tag or fragment.element.suspect in self._cleared
            ]
        )

    def _text(self, text: str) -> None:
        if text and not self._open[-1].is_furniture:
            decoded = (
                unescape(_LONG_CHAR_REF_PATTERN.sub(r"&#\1", text))
                if "&" in text
                else text
            )
            self._pieces.append(_Fragment(decoded, False, self._open[-1]))

    def _close(self) -> str:
        name = self._open.pop().name
        self._open_names[name] -= 1
        if name in _BLOCK_TAGS and not self._open[-1].is_furniture:
            self._pieces.append(
                _Fragment(f" {TAG_MARKER}/{name} ", True, self._open[-1])
            )
        return name

    def _end(self, name: str) -> None:
        if (
            name in _HEADING_TAGS
            and (block_tag := self._open[self._open[-1].block_depth].name)
            in _HEADING_TAGS
        ):
            name = block_tag
        if not self._open_names[name]:
            self._text(" " if name in _BLOCK_TAGS else "")
        while self._open_names[name] and (
            name in _BLOCK_TAGS or name in _BOILERPLATE_TAGS or self._is_in_inline()
        ):
            if self._close() == name:
                break

    def _is_in_inline(self) -> bool:
        return self._open[-1].name not in _BLOCK_TAGS

    def _start(self, name: str, attributes: str) -> None:
        is_block = name in _BLOCK_TAGS
        if is_block and name != "br":
            tags_to_close = ("p", *_IMPLIED_END_TAGS.get(name, "").split())
            while self._open[self._open[-1].block_depth].name in tags_to_close:
                self._close()
        elif name in _NON_NESTING_TAGS and self._open_names[name]:
            self._end(name)
        parent = self._open[-1]
        block_depth = len(self._open) if is_block else parent.block_depth
        if parent.is_furniture:
            element = _Element(name, block_depth, True)
        else:
            token, is_boilerplate, is_suspect, scope = self._declared(
                name, attributes, parent.scope
            )
            if is_block:
                self._pieces.append(_Fragment(token, True, parent))
            region = self._new_region() if scope > parent.scope else parent.region
            if (
                scope == _MAIN > parent.scope
                or name == "h1"
                and self._takes_headline(region)
            ):
                self._clear(parent.suspect)
            if is_suspect:
                self._outer_suspects.append(parent.suspect)
            suspect_id = len(self._outer_suspects) - 1 if is_suspect else parent.suspect
            in_link = parent.in_link or name == "a" and "href" in attributes.lower()
            in_headline = parent.in_headline or name == "h1"
            element = _Element(
                name,
                block_depth,
                is_boilerplate,
                suspect_id,
                scope,
                in_link,
                in_headline,
                region,
            )
        if name not in _VOID_TAGS and not (name == "svg" and attributes.endswith("/")):
            self._open.append(element)
            self._open_names[name] += 1

    def _new_region(self) -> int:
        self._has_headline.append(False)
        return len(self._has_headline) - 1

    def _takes_headline(self, region: int) -> bool:
        """Record an h1 and return whether it marks the main content: first in its region or, if it has none, in a form."""
        is_first, self._has_headline[region] = not self._has_headline[region], True
        return is_first if region else self._open_names["form"] > 0

    def _clear(self, suspect_id: int) -> None:
        """Unflag a suspected element and its ancestors: wrappers of the main content are layout, whatever their names."""
        while suspect_id not in self._cleared:
            self._cleared.add(suspect_id)
            suspect_id = self._outer_suspects[suspect_id]


def _blocks(fragments: list[_Fragment]) -> Iterator[_Fragment]:
    """Merge the text between consecutive tag tokens, dropping link-heavy blocks outside articles and headlines."""
    spans = []
    for fragment in (*fragments, _Fragment("", True, _Element())):
        if not fragment.is_tag:
            spans.append(fragment)
            continue
        if spans and (text := " ".join("".join([span.text for span in spans]).split())):
            element = max(spans, key=lambda span: len(span.text)).element
            link_chars = sum(
                len(span.text.strip()) + 1 for span in spans if span.element.in_link
            )
            if (
                link_chars <= _MAX_LINK_SHARE * len(text)
                or element.scope == _ARTICLE
                or element.in_headline
            ):
                yield _Fragment(text, False, element)
        spans = []
        yield fragment


def _build_token_stream(fragments: list[_Fragment]) -> tuple[str, bool]:
    """Build the stream from the narrowest scope that has a headline or more than ``_MIN_ARTICLE_SHARE`` of the text."""
    fragments = list(_blocks(fragments))
    blocks = [fragment for fragment in fragments if not fragment.is_tag]
    headline_scope = max(
        (block.element.scope for block in blocks if block.element.in_headline),
        default=_ANYWHERE,
    )
    sizes = [
        sum(len(block.text) for block in blocks if block.element.scope >= scope)
        for scope in range(3)
    ]
    scope = max(
        headline_scope,
        sum(size > _MIN_ARTICLE_SHARE * sizes[_ANYWHERE] for size in sizes[_MAIN:]),
    )
    stream_parts = (
        text
        for text, is_tag, element in fragments
        if is_tag
        or element.scope >= scope
        or element.in_headline
        and element.scope == headline_scope
    )
    return "".join(stream_parts).replace("  ", " ").strip(" "), scope > _ANYWHERE
