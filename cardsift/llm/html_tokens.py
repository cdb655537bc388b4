"""Parse HTML into a well-nested tree of block elements and text nodes for wrapper induction."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from enum import Enum, auto
from functools import lru_cache
from html import unescape

TEXT_TAG = "#text"

# Block-level elements, which start a new text block. All others are treated as inline.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup li main menu nav ol p pre "
    "section summary table tbody td tfoot th thead tr ul".split()
)
_BREAK_TAGS = frozenset({"body", "br", "hr"})
_VOID_TAGS = frozenset(
    "area base col embed img input link meta source track wbr".split()
)
_CONTROL_TAGS = frozenset({"button", "label", "select", "svg"})
# Open elements that each start tag implicitly closes. Any block also closes an open paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Tags and class, ID or role keywords that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset(
    {"aside", "dialog", "footer", "form", "header", "menu", "nav"}
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies footer header masthead menu modal nav navbar "
    "navigation newsletter notice pager pagination popup promo related replies reply share "
    "sidebar social sponsor sponsored subscribe toolbar widget".split()
)
# A name marks boilerplate if it combines boilerplate keywords with only these position and layout
# words. With any other word, as in "has-sidebar" or "share-price", it is only marked as suspect.
_LAYOUT_WORDS = frozenset(
    "area articles bar block bottom box btn button buttons col column container form global icon "
    "icons inline inner item items left link links list main outer page panel post posts primary "
    "right secondary section signup site slot stories text top unit wrap wrapper".split()
)
_COMMENT_SECTION_WORDS = frozenset({"comment", "comments", "replies", "reply"})
HEADINGS = frozenset({"h1", "h2", "h3", "h4", "h5", "h6"})
SENTENCE_END_PATTERN = re.compile(r"[.!?…。！？]\W{0,3}$")
# Wrappers are recursive, so deeply nested pages keep this many outer and inner levels and flatten
# the levels in between. This runs last, once all tags are closed and all boilerplate is identified.
_OUTER_LEVELS, _INNER_LEVELS = 48, 16
_ARTICLE_TAGS = frozenset({"article", "main"})

_MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(script|style|title|textarea|noscript|template|iframe)(?![\w-]).*?(?:</\1\s*>|\Z)
      | <(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)(?:>|\Z)
      | <[!?][^>]*+(?:>|\Z)
      | \Z""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([\w-]++)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")


class ContentHint(Enum):
    """Boilerplate classification of an element, based on its tag and attributes."""

    NONE = auto()
    # Possibly boilerplate. The wrapper decides based on where text varies across the host's pages.
    SUSPECT = auto()
    # Boilerplate, unless it contains the page's main content.
    FRAME = auto()
    FURNITURE = auto()


@dataclass(slots=True)
class Node:
    """A block element with its children, or a text block. Nodes with equal labels can be aligned.

    ``own_chars`` excludes links and nested boilerplate (``is_furniture``). ``is_constant`` is set
    once a text is known to be part of its host's template.
    """

    tag: str
    label: str
    hint: ContentHint = ContentHint.NONE
    is_furniture: bool = False
    is_constant: bool = False
    children: list[Node] = field(default_factory=list)
    text: str = ""
    chars: int = 0
    link_chars: int = 0
    own_chars: int = 0
    has_heading: bool = False
    has_headline: bool = False
    has_article: bool = False
    height: int = 0


def parse_page(html: str) -> Node:
    """Parse HTML into a tree of blocks, closing any unclosed tags. Accepts any string."""
    builder, position = _TreeBuilder(), 0
    for match in _MARKUP_PATTERN.finditer(html):
        if match.start() > position:
            builder.add_text(html[position : match.start()])
        position = match.end()
        _, is_end_tag, tag, attributes = match.groups()
        if tag and is_end_tag:
            builder.end(tag.lower())
        elif tag:
            builder.start(tag.lower(), attributes)
    return builder.finish()


class _TreeBuilder:
    def __init__(self) -> None:
        self._open = [Node("html", "html")]
        self._open_tags: Counter[str] = Counter()
        self._furniture: list[Node] = []
        self._pieces: list[str] = []
        self._link_chars = 0
        self._in_link = False
        # Tracks nesting of the inline tag that opened the current boilerplate span within a block.
        self._muted: list[str] = []

    def add_text(self, raw_text: str) -> None:
        if not self._muted:
            self._pieces.append(unescape(raw_text))
            self._link_chars += self._in_link * len(raw_text)

    def start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_text()
            while self._open[-1].tag == "p" or self._open[
                -1
            ].tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._close()
            self._open.append(Node(tag, *_classify_tag(tag, attributes)))
            self._open_tags[tag] += 1
        elif tag in _BREAK_TAGS:
            self._end_text()
        elif tag not in _VOID_TAGS and not attributes.endswith((" /", '"/')):
            self._in_link |= tag == "a"
            if tag in self._muted or (
                not self._muted and _classify_tag(tag, attributes)[2]
            ):
                self._muted.append(tag)

    def end(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_text()
            if self._open_tags[tag]:
                while self._close().tag != tag:
                    pass
        else:
            self._in_link &= tag != "a"
            if tag in self._muted:
                self._muted.pop()

    def finish(self) -> Node:
        self._end_text()
        while len(self._open) > 1:
            self._close()
        page = self._open[0]
        # Unflag containers of the main content, such as a layout named after its sidebar or a form
        # that wraps the whole page.
        content_chars = page.own_chars
        for node in reversed(self._furniture):
            if node.has_headline and 2 * node.chars > page.chars:
                node.is_furniture = False
            elif (
                node.hint is ContentHint.FRAME
                and node.chars - node.link_chars > content_chars
            ):
                node.is_furniture, node.hint = False, ContentHint.SUSPECT
            content_chars += node.own_chars * (not node.is_furniture)
        _flatten_middle_levels(page, _OUTER_LEVELS - 1)
        return page

    def _end_text(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            link_chars = min(self._link_chars, len(text))
            char_counts = {
                "chars": len(text),
                "link_chars": link_chars,
                "own_chars": len(text) - link_chars,
            }
            self._add(Node(TEXT_TAG, TEXT_TAG, text=text, **char_counts))
        self._pieces, self._link_chars, self._muted = [], 0, []

    def _close(self) -> Node:
        node = self._open.pop()
        self._open_tags[node.tag] -= 1
        if node.label in ("div", "section", "td") and node.children:
            node.label += ">" + node.children[0].tag
        node.has_headline |= node.tag == "h1"
        node.has_article |= node.tag in _ARTICLE_TAGS
        node.has_heading |= node.tag in HEADINGS
        if node.is_furniture:
            in_article = self._open_tags["article"]
            if node.tag == "header" and (in_article or self._open_tags["main"]):
                _keep_title_and_lead(node)
            elif (
                node.tag != "header"
                and not in_article
                and (node.has_heading or node.has_article)
            ):
                self._furniture.append(node)
        self._add(node)
        return node

    def _add(self, node: Node) -> None:
        if node.chars:
            parent = self._open[-1]
            parent.children.append(node)
            parent.chars += node.chars
            parent.link_chars += node.link_chars
            parent.own_chars += node.own_chars * (not node.is_furniture)
            parent.has_heading |= node.has_heading
            parent.has_headline |= node.has_headline
            parent.has_article |= node.has_article and not node.is_furniture
            parent.height = max(parent.height, node.height + 1)


def _keep_title_and_lead(header: Node) -> None:
    """Keep an article's header, marking only metadata such as a date or byline as boilerplate.

    A child is metadata if it has no heading, doesn't end a sentence and is no longer than the title.
    """

    def ends_sentence(node: Node) -> bool:
        while node.children:
            node = node.children[-1]
        return bool(SENTENCE_END_PATTERN.search(node.text))

    title_chars = max(
        (child.chars for child in header.children if child.has_heading), default=0
    )
    header.is_furniture, header.hint = False, ContentHint.NONE
    for child in header.children:
        child.is_furniture |= not (
            child.has_heading or child.chars > title_chars or ends_sentence(child)
        )


def _flatten_middle_levels(
    node: Node, outer_levels: int, marks: frozenset[str] = _ARTICLE_TAGS
) -> None:
    """Unwrap elements with deep subtrees below the top ``outer_levels`` levels.

    Boilerplate and the outermost occurrence of each tag in ``marks`` are preserved.
    """

    def is_deep_content(child: Node) -> bool:
        return child.height > _INNER_LEVELS and not child.is_furniture

    if outer_levels <= 0:
        stack, node.children = node.children[::-1], []
        marks -= {node.tag}
        while stack:
            if is_deep_content(child := stack.pop()) and child.tag not in marks:
                stack += reversed(child.children)
            else:
                node.children.append(child)
    for child in filter(is_deep_content, node.children):
        _flatten_middle_levels(child, outer_levels - 1, marks)


@lru_cache(4096)
def _classify_tag(tag: str, attributes: str) -> tuple[str, ContentHint, bool]:
    """Return a start tag's label, its content hint and whether it is boilerplate.

    The label omits digits from class, ID and role names because they vary between pages.
    """
    attrs = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    names = " ".join(attrs.get(name, "") for name in ("class", "id", "role")).split()
    word_sets = [
        {word.lower() for word in _WORD_PATTERN.findall(name)} for name in names
    ]
    matches = [words for words in word_sets if words & _BOILERPLATE_WORDS]
    is_hidden = "hidden" in attrs or "display:none" in attrs.get("style", "").replace(
        " ", ""
    )
    strong_matches = [
        words for words in matches if words <= _BOILERPLATE_WORDS | _LAYOUT_WORDS
    ]
    if (
        is_hidden
        or tag in _CONTROL_TAGS
        or any(words & _COMMENT_SECTION_WORDS for words in strong_matches)
    ):
        hint = ContentHint.FURNITURE
    elif tag in _BOILERPLATE_TAGS:
        hint = ContentHint.FRAME if tag == "form" else ContentHint.FURNITURE
    else:
        hint = (
            ContentHint.FRAME
            if strong_matches
            else ContentHint.SUSPECT if matches else ContentHint.NONE
        )
    label = ".".join([tag, *_WORD_PATTERN.findall(names[0] if names else "")])
    return label, hint, hint in (ContentHint.FRAME, ContentHint.FURNITURE)
