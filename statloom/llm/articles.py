"""Article extraction from a single page using its host's template.

Text that is constant across the host belongs to the template. Varying text is content, but it also includes adverts,
teasers and comments. The article is therefore taken from where most of the host's varying text is located, excluding
elements that the markup identifies as boilerplate.
"""

from collections import defaultdict
from collections.abc import Collection
from itertools import dropwhile, takewhile

from statloom.llm.dom import Block, Element, join_blocks, parse_page
from statloom.llm.templates import (
    Alignment,
    Slot,
    Tally,
    align,
    pooled_children,
    text_key,
)

# A slot is constant if nearly all of its text recurs on at least this fraction of its pages.
RECURRING_SHARE = 0.6
NEAR_TOTAL_SHARE = 0.9
# Within varying text, a line is constant only if it appears on nearly all pages, and on at least this many.
MIN_CONSTANT_LINE_PAGES = 8
# Minimum fraction of varying text for an element's direct text, or a section with a headline, to count as the article.
SIGNIFICANT_SHARE = 0.25

_NAMELESS_FRAMES = ("div", "table", "td", "tr")
_FRAMES = (*_NAMELESS_FRAMES, "center", "form", "section")


def extract_article_text(html: str, template: Slot | None) -> str:
    """Extract a page's article text, one block per line.

    Retry without the template if it yields nothing, as happens when the host only has duplicates of the article.
    """
    page, _ = parse_page(html)
    _drop_boilerplate(page, _count_non_link_chars(page))
    return join_blocks(
        (template and _PageAnalysis(page, template).article())
        or _PageAnalysis(page, None).article()
    )


def strip_boilerplate(page: Element) -> str:
    """Remove elements marked up as boilerplate (menus, adverts, etc.) in place and return the remaining text."""
    _drop_boilerplate(page, _count_non_link_chars(page))
    return join_blocks(
        [block for element in page.descendants() for block in element.blocks]
    )


class _PageAnalysis:
    """Holds a page's varying blocks and each element's weight: its average count of varying characters per page."""

    def __init__(self, page: Element, template: Slot | None):
        self._page = page
        self._varying: dict[Element, list[Block]] = {}
        self._own_weight: dict[Element, float] = {}
        self._weight: dict[Element, float] = {}
        self._leads_to_main: set[Element] = set()
        self._weigh(page, template, align(page, template)[1] if template else [])

    def article(self) -> list[Block]:
        """Descend by weight to the article's blocks, including a preceding headline and any content in between."""
        element, intro = self._page, []
        while (parts := self._heaviest_parts(element)) != [element]:
            intro = (
                self._opening(element.children[: element.children.index(parts[0])])
                or intro
            )
            if len(parts) > 1:
                break
            (element,) = parts
        body = [block for part in parts for block in self._content(part)]
        body_headline = self._headline(parts, constant_too=True)
        if set(body) <= set(body_headline) and self._has_constant_text(parts):
            return []
        return body if body_headline else intro + body

    def _weigh(
        self,
        element: Element,
        slot: Slot | None,
        pairs: Alignment,
        line_keys: Collection[int] = (),
    ) -> None:
        """Recursively compute the varying blocks and weights of a subtree.

        `line_keys` identifies the texts that are constant among the element and its siblings, regardless of position.
        """
        constant = _constant_texts(slot) if slot else {}
        varying = element.blocks
        if constant or line_keys:
            varying = [
                block
                for block in varying
                if (key := text_key(block.text)) not in constant
                and key not in line_keys
            ]
        own_weight = sum(block.plain_chars for block in varying)
        if slot and own_weight:
            own_weight = (
                max(slot.own.plain_chars - sum(constant.values()), own_weight)
                / slot.pages
            )
        matched = {
            index: (slot.children[slot_index], child_pairs)
            for index, slot_index, child_pairs in pairs
        }
        pooled = set(pooled_children(element))
        pooled_lines = (
            _constant_lines(slot.pooled, slot.pages) if slot and pooled else ()
        )
        for index, child in enumerate(element.children):
            self._weigh(
                child,
                *matched.get(index, (None, [])),
                pooled_lines if child in pooled else (),
            )
        self._varying[element] = varying
        self._own_weight[element] = own_weight
        self._weight[element] = own_weight + sum(
            self._weight[child] for child in element.children
        )
        if element.main or not self._leads_to_main.isdisjoint(element.children):
            self._leads_to_main.add(element)

    def _heaviest_parts(self, element: Element) -> list[Element]:
        """Return the child or same-label children containing the article, or the element itself if none does."""
        if element.tag == "article" or not element.children:
            return [element]
        has_headline = any(
            child.tag == "h1" and self._varying[child] for child in element.children
        )
        groups = defaultdict(list)
        for child in element.children:
            # Unnamed containers can each have a different role, so only group named containers and body text by label.
            is_container = child.children or (
                len(child.blocks) > 1 and not has_headline
            )
            groups[
                (
                    child
                    if is_container and child.label in _NAMELESS_FRAMES
                    else child.label
                )
            ].append(child)
        by_weight = sorted(groups.values(), key=self._total, reverse=True)
        # Prefer a group with the headline and enough text over a higher-weight one, which may be the comments.
        eligible = takewhile(
            lambda parts: self._total(parts)
            >= SIGNIFICANT_SHARE * self._total(by_weight[0]),
            by_weight,
        )
        headline_group = next(
            (
                parts
                for parts in eligible
                if parts[0].tag in _FRAMES and self._is_headed_text(parts)
            ),
            None,
        )
        main_group = next(
            (parts for parts in by_weight if not self._leads_to_main.isdisjoint(parts)),
            None,
        )
        if main_group and not (
            headline_group and self._total(headline_group) > self._total(main_group)
        ):
            return [part for part in main_group if part in self._leads_to_main]
        if self._own_weight[element] >= SIGNIFICANT_SHARE * self._weight[element]:
            return [element]
        is_dominant = (
            by_weight[0][0].tag in _FRAMES
            and self._total(by_weight[0]) > self._weight[element] / 2
        )
        return headline_group or (by_weight[0] if is_dominant else [element])

    def _is_headed_text(self, parts: list[Element]) -> bool:
        blocks = [
            block
            for part in parts
            for block in self._content(part)
            if block.plain_chars
        ]
        return len(blocks) > 2 and bool(self._headline(parts))

    def _opening(self, siblings: list[Element]) -> list[Block]:
        from_heading = list(
            dropwhile(
                lambda sibling: sibling.tag != "h1" or not self._varying[sibling],
                siblings,
            )
        )
        return [
            block for sibling in from_heading for block in self._content(sibling)
        ] or self._headline(siblings)

    def _total(self, elements: list[Element]) -> float:
        return sum(self._weight[element] for element in elements)

    def _headline(
        self, elements: list[Element], constant_too: bool = False
    ) -> list[Block]:
        """Return the blocks of the last `h1` in `elements`.

        Constant headings are skipped unless `constant_too` is set, since outside the article they are the site name.
        """
        headings = [
            node
            for element in elements
            for node in element.descendants()
            if node.tag == "h1"
        ]
        candidates = (
            heading.blocks if constant_too else self._varying[heading]
            for heading in reversed(headings)
        )
        return next(filter(None, candidates), [])

    def _has_constant_text(self, elements: list[Element]) -> bool:
        descendants = (node for element in elements for node in element.descendants())
        return any(len(self._varying[node]) < len(node.blocks) for node in descendants)

    def _content(self, element: Element) -> list[Block]:
        blocks = list(element.blocks if element.tag == "h1" else self._varying[element])
        for child in element.children:
            child_blocks = self._content(child)
            if not _is_link_list(child_blocks):
                blocks += child_blocks
        return blocks


def _constant_texts(slot: Slot) -> dict[int, int]:
    """Map the key of each template text in a slot to its total character count across all pages."""
    recurring = _frequent_text_chars(slot.own, max(2, RECURRING_SHARE * slot.pages))
    if (
        not recurring
        or sum(recurring.values()) >= NEAR_TOTAL_SHARE * slot.own.plain_chars
    ):
        return recurring
    return _constant_lines(slot.own, slot.pages)


def _constant_lines(text_stats: Tally, page_count: int) -> dict[int, int]:
    """Return the constant lines within varying text.

    The result is empty if they make up a quarter or more of it, since the pages are then versions of one article.
    """
    lines = _frequent_text_chars(
        text_stats, max(MIN_CONSTANT_LINE_PAGES, NEAR_TOTAL_SHARE * page_count)
    )
    return lines if sum(lines.values()) < text_stats.plain_chars / 4 else {}


def _frequent_text_chars(text_stats: Tally, min_count: float) -> dict[int, int]:
    return {
        key: count * chars
        for key, (count, chars) in text_stats.texts.items()
        if count >= min_count
    }


def _drop_boilerplate(element: Element, page_chars: int) -> None:
    element.children = [
        child
        for child in element.children
        if not child.furniture or _is_page_wrapper(child, page_chars)
    ]
    for child in element.children:
        _drop_boilerplate(child, page_chars)


def _is_page_wrapper(element: Element, page_chars: int) -> bool:
    """Return whether apparent boilerplate, such as `<form>` or `<div class="sidebar-left">`, wraps the article."""
    tags = {node.tag for node in element.descendants()}
    return "main" in tags or (
        "h1" in tags
        and ("article" in tags or _count_non_link_chars(element) > page_chars / 2)
    )


def _count_non_link_chars(element: Element) -> int:
    return sum(
        block.plain_chars for node in element.descendants() for block in node.blocks
    )


def _is_link_list(blocks: list[Block]) -> bool:
    return len(blocks) > 1 and 3 * sum(block.plain_chars for block in blocks) < sum(
        len(block.text) for block in blocks
    )
