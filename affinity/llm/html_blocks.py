"""Parse HTML into text blocks: the text between block-level tags, with features describing each block's tag path.

The parser tolerates unclosed and unmatched tags much as a browser does, and runs in time linear in the page size.
"""

import html
import re
from collections import Counter
from typing import NamedTuple

# Semantic roles, and the keywords in an element's tag name, class, id or role attribute that indicate them.
ROLE_WORDS = {
    "article": "article main content post entry story articlebody prose",
    "menu": "nav navigation navbar menu breadcrumb breadcrumbs pagination pager toolbar",
    "header": "header masthead topbar banner",
    "footer": "footer contentinfo copyright colophon legal",
    "sidebar": "aside sidebar complementary widget related recommended trending share social",
    "notice": "dialog cookie cookies consent gdpr notice alert popup modal",
    "advert": "ad ads advert adverts advertisement advertising sponsor sponsored promo",
    "form": "form search newsletter subscribe signup login",
    "comments": "comment comments reply replies discussion",
}
_BLOCK_TAGS = """address article aside blockquote body button caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hgroup hr html label legend li main menu nav ol p pre
    section summary table tbody td tfoot th thead tr ul""".split()
# A tag path is encoded as a bitmask, with one bit for each of these roles and tags.
MARKS = [*ROLE_WORDS, *(f"<{tag}>" for tag in _BLOCK_TAGS)]
ROLE_BITS = {role: 1 << MARKS.index(role) for role in ROLE_WORDS}

_TAG_BITS = {tag: 1 << MARKS.index(f"<{tag}>") for tag in _BLOCK_TAGS}
_WORD_BITS = {
    word: ROLE_BITS[role]
    for role, words in ROLE_WORDS.items()
    for word in words.split()
}
# Elements with no readable text. An unclosed raw-text element extends to the end of the page.
_RAW_TAGS = "script style textarea".split()
_OPAQUE_TAGS = "title noscript template iframe svg select object".split()
_END_TAGS = {
    tag: re.compile(rf"</{tag}\s*>", re.IGNORECASE) for tag in _RAW_TAGS + _OPAQUE_TAGS
}
# Elements that are implicitly closed by a sibling with the same tag.
_SIBLING_TAGS = frozenset("li dt dd td th tr".split())

_MARKUP = re.compile(
    r"""<(?: (/?) ([a-z][^\s/>]*+) ((?: [^>=]++ | =\s*+"[^"]*+" | =\s*+'[^']*+' | = )*+) (?:>|\Z)
           | !--.*?(?:-->|\Z)
           | [!?/][^>]*+(?:>|\Z) )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
_NAMING_ATTRIBUTE = re.compile(
    r"""\s(?:class|id|role|itemprop)\s*=\s*("[^"]*"|'[^']*'|\S+)""", re.IGNORECASE
)
# A character reference far outside the Unicode range. Python refuses to parse integers with thousands of digits.
_OVERLONG_CHAR_REFERENCE = re.compile("&#[0-9]{100,};?")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class Block(NamedTuple):
    """A text block. ``path`` is a bitmask of all enclosing elements, ``nearest`` of the innermost tag and role."""

    text: str
    path: int
    nearest: int
    depth: int
    link_share: float


class _Element(NamedTuple):
    tag: str
    path: int
    role: int


def parse_blocks(page: str) -> list[Block]:
    """Return a page's text blocks in order, with character references decoded and whitespace collapsed."""
    parser = _BlockParser()
    position = 0
    unclosed_tags = set()
    while markup := _MARKUP.search(page, position):
        if markup.start() > position:
            parser.add_text(page[position : markup.start()])
        position = markup.end()
        closing_slash, tag, attributes = markup.groups("")
        tag = tag.lower()
        if closing_slash:
            parser.close(tag)
        elif tag not in _END_TAGS:
            parser.open(tag, attributes)
        elif tag not in unclosed_tags and not attributes.endswith("/"):
            if end_match := _END_TAGS[tag].search(page, position):
                position = end_match.end()
            elif tag in _RAW_TAGS:
                position = len(page)
            else:
                unclosed_tags.add(tag)
    parser.add_text(page[position:])
    parser.end_block()
    return parser.blocks


class _BlockParser:
    """Tracks the stack of open block elements and buffers the text since the last block boundary."""

    def __init__(self):
        self.blocks: list[Block] = []
        self._open = [_Element("", 0, 0)]
        self._open_tags = Counter()
        self._parts = []
        self._linked = 0
        self._in_link = False

    def add_text(self, raw: str) -> None:
        self._parts.append(
            text := html.unescape(_OVERLONG_CHAR_REFERENCE.sub("\ufffd", raw))
        )
        self._linked += len(text) * self._in_link

    def open(self, tag: str, attributes: str) -> None:
        if tag == "a":
            self._in_link = True
        elif tag == "br":
            self._parts.append(" ")
        elif tag in _TAG_BITS:
            self.end_block()
            current_tag = self._open[-1].tag
            if current_tag == "p" or (current_tag == tag and tag in _SIBLING_TAGS):
                self.close(current_tag)
            if tag != "hr":
                parent = self._open[-1]
                role = _infer_roles(tag, attributes)
                self._open.append(
                    _Element(
                        tag, parent.path | _TAG_BITS[tag] | role, role or parent.role
                    )
                )
                self._open_tags[tag] += 1

    def close(self, tag: str) -> None:
        if tag == "a":
            self._in_link = False
        elif tag in _TAG_BITS:
            self.end_block()
            self._in_link, closed_tag = False, None
            while closed_tag != tag and self._open_tags[tag]:
                closed_tag = self._open.pop().tag
                self._open_tags[closed_tag] -= 1

    def end_block(self) -> None:
        if not self._parts:
            return
        raw = "".join(self._parts)
        if text := " ".join(raw.split()):
            tag, path, role = self._open[-1]
            nearest = _TAG_BITS.get(tag, 0) | role
            self.blocks.append(
                Block(text, path, nearest, len(self._open), self._linked / len(raw))
            )
        self._parts, self._linked = [], 0


def _infer_roles(tag: str, attributes: str) -> int:
    """Return the bitmask of roles indicated by an element's tag and attributes.

    Attribute values on ``html`` and ``body``, and all but the first on an article, are ignored. They are
    modifiers rather than roles, as in "post has-comments".
    """
    role = _WORD_BITS.get(tag, 0)
    if attributes and tag not in ("html", "body"):
        names = " ".join(_NAMING_ATTRIBUTE.findall(attributes)).split()
        for part in _NAME_PART.findall(
            " ".join(names[:1] if role == ROLE_BITS["article"] else names)
        ):
            role |= _WORD_BITS.get(part.lower(), 0)
    return role
