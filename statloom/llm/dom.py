"""Parse an HTML page into a tree of layout elements, with the visible text split into blocks.

Inline elements do not get their own nodes, nor do paragraphs, lists and subheadings without a class or id. Their
text is attached to the enclosing element, so pages with the same layout yield the same tree at any article length.
"""

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from typing import NamedTuple

from statloom.sources.markup import MARKUP, decode_text, parse_attributes

# Text in more deeply nested elements is attached to the ancestor at this depth.
MAX_DEPTH = 64

# Tag names, grouped by parsing behaviour.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = frozenset(
    "audio button canvas iframe noscript object select svg template textarea title video".split()
)
_PROSE_TAGS = frozenset(
    "blockquote caption dd dl dt figcaption figure h2 h3 h4 h5 h6 li ol p pre summary tbody tfoot thead ul".split()
)
_LAYOUT_TAGS = frozenset(
    "address article aside center details dialog div fieldset footer form h1 header hgroup main menu nav section"
    " table td th tr".split()
)
_BLOCK_TAGS = _PROSE_TAGS | _LAYOUT_TAGS
# Open elements that each start tag implicitly closes, in addition to an open paragraph.
_ROW_CONTENT_TAGS = _BLOCK_TAGS - {"table", "tbody", "tfoot", "thead", "tr"}
_IMPLIED_END_TAGS = {"li": {"li"}, "dd": {"dd", "dt"}, "dt": {"dd", "dt"}}
_TABLE_IMPLIED_END_TAGS = _IMPLIED_END_TAGS | {
    "td": _ROW_CONTENT_TAGS,
    "th": _ROW_CONTENT_TAGS,
    "tr": _ROW_CONTENT_TAGS | {"tr"},
}

# Tags, ARIA roles and class/id keywords that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    "alert banner complementary contentinfo dialog form menu navigation search".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies"
    " copyright footer header masthead menu modal nav navbar navigation newsletter notice pager pagination popup"
    " promo related replies reply share sidebar social sponsor sponsored subscribe widget".split()
)
# Matches modifiers such as `with-sidebar`, which describe adjacent content rather than the element itself.
_LAYOUT_MODIFIER = re.compile(r"(?i)\b(?:and|has|no|with|without)[-_]\S+")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_NAMING_ATTRIBUTE = re.compile(r"(?i)\b(?:class|hidden|id|role|style)\b")
_HIDDEN_STYLE = re.compile(r"(?i)display\s*:\s*none|visibility\s*:\s*hidden")
_SERIAL_NUMBER = re.compile(r"(?<![a-zA-Z0-9])[0-9]+\b")


class Block(NamedTuple):
    """Text between two block boundaries, with its position in the page and its non-link character count."""

    place: int
    text: str
    plain_chars: int


@dataclass(eq=False)
class Element:
    """A layout tree node. `label` combines the tag name, id and classes, with serial numbers removed."""

    tag: str
    label: str
    # Whether the markup identifies the element as boilerplate (menu, advert, etc.) or as main content.
    furniture: bool = False
    main: bool = False
    children: list["Element"] = field(default_factory=list)
    blocks: list[Block] = field(default_factory=list)

    def descendants(self) -> Iterator["Element"]:
        """Yield this element and all its descendants in pre-order."""
        yield self
        for child in self.children:
            yield from child.descendants()


class _OpenTag(NamedTuple):
    """An open tag and the parser state that applies inside it."""

    tag: str
    element: Element
    depth: int
    unseen: bool
    in_article: bool
    # Stack index of the innermost block-level tag.
    block: int


def parse_page(html: str) -> tuple[Element, str | None]:
    """Return the layout tree and declared language. Tolerates unclosed, unmatched and arbitrarily nested tags."""
    builder = _TreeBuilder()
    parts = MARKUP.split(html)
    builder.add_text(parts[0].lstrip("\ufeff"))
    for tag, attributes, text in zip(
        parts[1::3], parts[2::3], parts[3::3], strict=True
    ):
        if tag and tag[0] == "/":
            builder.close(tag[1:].lower())
        elif tag:
            builder.open(tag.lower(), attributes)
        if text:
            builder.add_text(text)
    builder.end_block()
    return builder.root, builder.language


def join_blocks(blocks: list[Block]) -> str:
    """Join the text of `blocks` in document order, one block per line."""
    return "\n".join(block.text for block in sorted(blocks))


class _TreeBuilder:
    def __init__(self) -> None:
        self.root = Element("body", "body")
        self.language: str | None = None
        self._stack = [_OpenTag("", self.root, 0, False, False, 0)]
        self._open_tags: Counter[str] = Counter(a=0, table=0)
        self._pieces: list[str] = []
        self._link_chars = 0
        self._blocks = 0

    def add_text(self, text: str) -> None:
        if not self._stack[-1].unseen:
            self._pieces.append(text := decode_text(text))
            self._link_chars += len(text) if self._open_tags["a"] else 0

    def end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self._stack[-1].element.blocks.append(
                    Block(self._blocks, text, max(len(text) - self._link_chars, 0))
                )
                self._blocks += 1
            self._pieces, self._link_chars = [], 0

    def open(self, tag: str, attribute_text: str) -> None:
        if tag in ("html", "meta"):
            self.language = self.language or _declared_language(tag, attribute_text)
        elif tag in ("br", "hr"):
            self.end_block()
        elif tag in _BLOCK_TAGS:
            self.end_block()
            tags_to_close = (
                _TABLE_IMPLIED_END_TAGS
                if self._open_tags["table"]
                else _IMPLIED_END_TAGS
            ).get(tag, ())
            while (
                innermost := self._stack[self._stack[-1].block].tag
            ) == "p" or innermost in tags_to_close:
                self._close_from(self._stack[-1].block)
            self._push(tag, attribute_text)
        elif (
            tag not in _VOID_TAGS
            and tag not in ("head", "body")
            and not (tag in _IGNORED_TAGS and attribute_text[-1:] == "/")
        ):
            self._push(tag, attribute_text)

    def close(self, tag: str) -> None:
        if self._open_tags.get(tag):
            index = len(self._stack) - 1
            while self._stack[index].tag != tag:
                index -= 1
                if (
                    tag not in _BLOCK_TAGS
                    and tag not in _IGNORED_TAGS
                    and index < self._stack[-1].block
                ):
                    return
            self._close_from(index)
        elif tag == "p":
            self.end_block()

    def _push(self, tag: str, attribute_text: str) -> None:
        _, element, depth, ignored, in_article, block_index = self._stack[-1]
        attributes = (
            parse_attributes(attribute_text)
            if _NAMING_ATTRIBUTE.search(attribute_text)
            else {}
        )
        ignored = (
            ignored
            or tag in _IGNORED_TAGS
            or bool(attributes and _is_hidden(attributes))
        )
        if not ignored and depth < MAX_DEPTH and (attributes or tag in _LAYOUT_TAGS):
            child = _build_element(tag, attributes, in_article)
            if tag not in _BLOCK_TAGS:
                # Drop inline boilerplate here, since creating a node for it would split the enclosing block.
                ignored = child.furniture
            elif tag in _LAYOUT_TAGS or child.furniture or child.label != tag:
                element.children.append(child)
                element = child
                depth = depth + 1
                in_article = in_article or child.main
        block_index = len(self._stack) if tag in _BLOCK_TAGS else block_index
        self._stack.append(
            _OpenTag(tag, element, depth, ignored, in_article, block_index)
        )
        self._open_tags[tag] += 1

    def _close_from(self, index: int) -> None:
        while len(self._stack) > index:
            if self._stack[-1].tag in _BLOCK_TAGS:
                self.end_block()
            self._open_tags[self._stack.pop().tag] -= 1


def _build_element(tag: str, attributes: dict[str, str], in_article: bool) -> Element:
    names = f"{attributes.get('id', '')} {attributes.get('class', '')}"
    words = _NAME_WORD.findall(_LAYOUT_MODIFIER.sub("", names))
    markers = _BOILERPLATE_WORDS.intersection(map(str.lower, words)) | (
        _BOILERPLATE_TAGS & {tag}
    )
    role = attributes.get("role", "").lower()
    # A header inside an article contains the headline, so it is not boilerplate.
    is_boilerplate = (
        bool(markers - {"header"} if in_article else markers)
        or role in _BOILERPLATE_ROLES
    )
    label = " ".join([tag, *_SERIAL_NUMBER.sub("", names).split()])
    return Element(
        tag,
        label,
        is_boilerplate and tag != "main",
        tag in ("article", "main") or role in ("article", "main"),
    )


def _is_hidden(attributes: dict[str, str]) -> bool:
    return "hidden" in attributes or bool(
        _HIDDEN_STYLE.search(attributes.get("style", ""))
    )


def _declared_language(tag: str, attribute_text: str) -> str | None:
    attributes = parse_attributes(attribute_text)
    if tag == "html":
        return attributes.get("lang") or attributes.get("xml:lang")
    return (
        attributes.get("content")
        if attributes.get("http-equiv", "").lower() == "content-language"
        else None
    )
