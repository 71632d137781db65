"""A lenient HTML parser that builds a tree of block elements, with runs of inline text as its leaves."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

from slotmill.functions.shipping import pickle_module_by_value

pickle_module_by_value(__name__)

ROOT, TEXT = "#root", "#text"
HEADING_TAGS = ("h1", "h2", "h3", "h4", "h5", "h6")
# Elements that always become nodes. Others are inline, and become nodes only if they have a hint and contain a block.
BLOCK_TAGS = frozenset(
    """address article aside blockquote button caption center dd details dialog div dl dt fieldset figcaption figure
    footer form header hgroup label legend li main menu nav ol p pre section summary table td th tr ul""".split()
).union(HEADING_TAGS)
_BREAK_TAGS = frozenset(("br", "hr", "body", "html"))
_VOID_TAGS = frozenset(
    "area base col embed img input link meta source track wbr".split()
)
# Elements whose content is not part of the page text.
_EMBEDDED_CONTENT_TAGS = frozenset(
    "audio canvas iframe noscript object select svg template video".split()
)
# Maps a start tag to the open elements it implicitly closes. Paragraphs are handled separately.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
}
_IMPLIED_END_TAGS |= {"tr": ("td", "th", "tr")} | dict.fromkeys(
    HEADING_TAGS, HEADING_TAGS
)

# Keywords in class, id, role and label attributes, grouped by hint. If several hints match, the first takes precedence.
HINT_WORDS = {
    "comments": "comment comments commentlist disqus discussion replies reply respond responses reviews feedback",
    "advert": "ad ads adv advert adverts advertisement advertising adsbygoogle adslot sponsor sponsored promo",
    "notice": "cookie cookies consent gdpr notice notification alert popup modal overlay dialog disclaimer",
    "signup": "newsletter subscribe subscription signup login search",
    "social": "share sharing social related recommended popular trending tags pagination pager",
    "menu": "nav navbar navigation menu menubar breadcrumb breadcrumbs crumbs toolbar skip",
    "sidebar": "sidebar side aside widget widgets rail complementary",
    "footer": "footer foot copyright contentinfo colophon",
    "header": "header head masthead banner topbar",
    "article": "article post story entry prose blog",
    "content": "content main body text",
    "either": "paywall legal",
}
HIDDEN = "hidden"
_EMBEDDED = "embedded"
_UNCLOSED = "unclosed"
# The text of an inline element with one of these hints is excluded from its block.
_EXCLUDED_HINTS = (_EMBEDDED, _UNCLOSED, HIDDEN, "advert")
_HINT_PRECEDENCE = (*_EXCLUDED_HINTS, *HINT_WORDS, "")
_HINT_SETS = {hint: frozenset(words.split()) for hint, words in HINT_WORDS.items()}

_ATTRIBUTES = r"""(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>=]++|=)*+"""
_MARKUP = re.compile(
    rf"""<(?:
        !--(?:-?>|.*?(?:-->|\Z))
      | (script|style|title|textarea)(?=[\s>]){_ATTRIBUTES}(?<!/)>.*?(?:</\1\s*>|\Z)
      | (/?)([a-z][^\s/>]*+)({_ATTRIBUTES})(?:>|\Z)
      | [!?/][^>]*+(?:>|\Z)
    )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Position and container words that combine with a hint word in compound names such as "rightsidebar" and "adbox".
_FILLER_WORDS = "top bottom left right site page user reader box bar block area wrap wrapper container section list"
_NAME_PART = "|".join(sorted(set(_FILLER_WORDS.split()).union(*_HINT_SETS.values())))
_COMPOUND_NAME = re.compile(f"({_NAME_PART})({_NAME_PART})({_NAME_PART})?")
# Names like "has-sidebar", "tag-social" and "comments-open" describe context, topic or state, not the element's role.
_MODIFIER = re.compile(
    r"(?<![\w-])(?:(?:has|with|no|is|tag|category)[-_][\w-]*|[\w-]*[-_](?:open|closed|enabled|disabled)(?![\w-]))"
)
# Python rejects integers with thousands of digits. Truncating is safe, as nine digits already exceed any code point.
_LONG_NUMERIC_ENTITY = re.compile(r"&#(?=[0-9]{10})0*([0-9]{1,9})[0-9]*")
_HIDDEN_PATTERNS = {
    "style": re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE),
    "class": re.compile(
        r"(?<![\w-])(?:sr-only|visually-?hidden|screen-reader-(?:text|only))(?![\w-])"
    ),
    "aria-hidden": re.compile("true", re.IGNORECASE),
}


class Node(NamedTuple):
    """An element or a text block. ``parent`` is an index into the page's list of nodes."""

    parent: int
    depth: int
    tag: str
    hint: str
    text: str = ""
    linked: int = 0


def parse(html: str) -> list[Node]:
    """Parse a page into nodes in document order, root first. Accepts any input and runs in linear time.

    Comments, scripts, styles and other embedded content are dropped. An unclosed embedded element ends with its
    parent or at the next block. Character references are decoded, and whitespace within a block is collapsed to a
    single space. A line break ends a block.
    """
    builder = _TreeBuilder()
    offset = 0
    matches = list(_MARKUP.finditer(html))
    closed_indices = _find_closed_tags(matches)
    for index, markup in enumerate(matches):
        if offset < markup.start():
            builder.add_text(html[offset : markup.start()])
        offset = markup.end()
        _, closing, tag, attributes = markup.groups()
        if closing:
            builder.close(tag.lower())
        elif tag:
            builder.open(tag.lower(), attributes, index in closed_indices)
    builder.add_text(html[offset:])
    builder.end_block()
    return builder.nodes


def _find_closed_tags(matches: list[re.Match]) -> set[int]:
    """Return the indices of the start tags that have a matching end tag."""
    open_indices = defaultdict(list)
    closed_indices = set()
    for index, (_, closing, tag, attributes) in enumerate(
        map(re.Match.groups, matches)
    ):
        if closing and open_indices[tag.lower()]:
            closed_indices.add(open_indices[tag.lower()].pop())
        elif tag and not closing and not attributes.endswith("/"):
            open_indices[tag.lower()].append(index)
    return closed_indices


@dataclass(slots=True)
class _OpenElement:
    """An open element's tag, its own or nearest enclosing node, and the hint of the inline elements in between."""

    tag: str
    node: int
    hint: str = ""


class _TreeBuilder:
    def __init__(self):
        self.nodes = [Node(0, 0, ROOT, "")]
        self.stack = [_OpenElement(ROOT, 0)]
        self.open_tags: Counter[str] = Counter()
        self.in_link = False
        self.pieces: list[str] = []
        self.linked = 0
        # The hints of the text added to the current block so far.
        self.text_hints: set[str] = set()

    def add_text(self, raw: str) -> None:
        if (hint := self.stack[-1].hint) not in _EXCLUDED_HINTS:
            self.pieces.append(
                text := (
                    unescape(_LONG_NUMERIC_ENTITY.sub(r"&#\1", raw))
                    if "&" in raw
                    else raw
                )
            )
            if visible_chars := len(text.strip()):
                self.text_hints.add(hint)
                self.linked += visible_chars * self.in_link

    def open(self, tag: str, attributes: str, has_end_tag: bool) -> None:
        parent = self.stack[-1]
        if parent.hint == _EMBEDDED or tag in _EMBEDDED_CONTENT_TAGS:
            if has_end_tag:
                self._push(tag, parent.node, _EMBEDDED)
            elif parent.hint != _EMBEDDED and not attributes.endswith("/"):
                self._push(tag, parent.node, _UNCLOSED)
        elif tag in BLOCK_TAGS:
            self._make_room_for(tag)
            self._push(tag, self._add(tag, _infer_hint(attributes)))
        elif tag in _BREAK_TAGS:
            self.end_block()
        elif tag == "input":
            self._add(tag, "")
        elif tag not in _VOID_TAGS:
            self.in_link = "href" in attributes.lower() if tag == "a" else self.in_link
            if has_end_tag:
                # The tag of a custom element, such as <site-footer>, describes its role, so treat it as a class name.
                hint = _infer_hint(
                    f"{attributes} class={tag}" if "-" in tag else attributes
                )
                self._push(
                    tag, parent.node, min(parent.hint, hint, key=_HINT_PRECEDENCE.index)
                )

    def close(self, tag: str) -> None:
        if (
            tag in HEADING_TAGS
            and (heading := self.nodes[self.stack[-1].node].tag) in HEADING_TAGS
        ):
            tag = heading
        if self.open_tags[tag]:
            while self._pop() != tag:
                pass
        elif tag in BLOCK_TAGS or tag in _BREAK_TAGS:
            self.end_block()
        self.in_link &= tag not in ("a", "li", "td", "nav")

    def end_block(self) -> None:
        if self.text_hints:
            text = " ".join("".join(self.pieces).split())
            hint = self.text_hints.pop() if len(self.text_hints) == 1 else ""
            self._add(TEXT, hint, text, min(self.linked, len(text)))
            self.text_hints.clear()
        self.pieces.clear()
        self.linked = 0

    def _make_room_for(self, tag: str) -> None:
        """Apply a block tag's implied end tags. An enclosing inline element with a hint stays open as a node."""
        self.end_block()
        while self.stack[-1].hint == _UNCLOSED:
            self._pop()
        if (wrapper := self.stack[-1]).hint:
            wrapper.node, wrapper.hint = self._add("div", wrapper.hint), ""
        tags_to_close = (
            ("p", *_IMPLIED_END_TAGS.get(tag, ()))
            if tag not in ("button", "label")
            else ()
        )
        while self.nodes[self.stack[-1].node].tag in tags_to_close:
            self._pop()

    def _add(self, tag: str, hint: str, text: str = "", link_chars: int = 0) -> int:
        parent = self.stack[-1].node
        self.nodes.append(
            Node(parent, self.nodes[parent].depth + 1, tag, hint, text, link_chars)
        )
        return len(self.nodes) - 1

    def _push(self, tag: str, node: int, hint: str = "") -> None:
        self.stack.append(_OpenElement(tag, node, hint))
        self.open_tags[tag] += 1

    def _pop(self) -> str:
        if self.stack[-1].node != self.stack[-2].node:
            self.end_block()
        tag = self.stack.pop().tag
        self.open_tags[tag] -= 1
        return tag


def _infer_hint(attributes: str) -> str:
    """Infer an element's hint from its attributes. Return an empty string if none matches."""
    words = set()
    for name, value in _ATTRIBUTE.findall(attributes):
        name = name.lower()
        if name == "hidden" or (
            name in _HIDDEN_PATTERNS and _HIDDEN_PATTERNS[name].search(value)
        ):
            return HIDDEN
        # Longer ARIA labels are free text and could match a hint word by accident.
        if name in ("class", "id", "role", "itemprop") or (
            name == "aria-label" and len(value.split()) <= 2
        ):
            words.update(map(str.lower, _NAME_WORD.findall(_MODIFIER.sub("", value))))
    words.update(
        [
            part
            for match in map(_COMPOUND_NAME.fullmatch, words)
            if match
            for part in match.groups("")
        ]
    )
    return (
        next((hint for hint, keywords in _HINT_SETS.items() if words & keywords), "")
        if words
        else ""
    )
