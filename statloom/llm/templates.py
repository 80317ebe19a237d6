"""Page templates: the structure shared by a host's pages, stored as a tree of slots that each DOM is aligned to.

Trees are aligned by simple tree matching (Yang, "Identifying syntactic differences between two programs", 1991),
which finds the maximum matching that preserves labels, parents and sibling order. A single page is itself a template,
and merging two templates produces another, so a host's pages can be aggregated across any number of tasks.
"""

import json
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from xxhash import xxh3_64_intdigest

from statloom.llm.dom import Block, Element


@dataclass
class Tally:
    """Text frequencies at one template position, with the total non-link character count across all pages."""

    plain_chars: int
    # Maps a block's text hash to (page count at this position, non-link character count).
    texts: dict[int, tuple[int, int]]

    def add(self, other: "Tally") -> None:
        """Merge the counts from `other` in place."""
        self.plain_chars += other.plain_chars
        for key, (count, chars) in other.texts.items():
            current_count, current_chars = self.texts.get(key, (0, 0))
            self.texts[key] = (current_count + count, max(current_chars, chars))


@dataclass(eq=False)
class Slot:
    """A template node holding the page count and text statistics of the elements aligned to it."""

    label: str
    pages: int
    own: Tally
    # Texts of all children that share a label with a sibling, pooled because a line may appear in any of them.
    pooled: Tally
    children: list["Slot"]

    def descendants(self) -> Iterator["Slot"]:
        """Yield this slot and all its descendants in pre-order."""
        yield self
        for child in self.children:
            yield from child.descendants()


# For two matched nodes: (left index, right index, nested alignment) for each pair of matched children.
Alignment = list[tuple[int, int, "Alignment"]]


def text_key(text: str) -> int:
    """Return the signed 64-bit hash that slots use as the key for a block's text."""
    return xxh3_64_intdigest(text.encode()) - 2**63


def pooled_children(element: Element) -> list[Element]:
    """Return the children that share a label with a sibling."""
    if len(element.children) < 2:
        return []
    label_counts = Counter(child.label for child in element.children)
    return [child for child in element.children if label_counts[child.label] > 1]


def build_template(element: Element) -> Slot:
    """Build a template from a single page."""
    pooled = _tally_blocks(
        block for child in pooled_children(element) for block in child.blocks
    )
    return Slot(
        element.label,
        1,
        _tally_blocks(element.blocks),
        pooled,
        [build_template(child) for child in element.children],
    )


def align(left: Slot | Element, right: Slot | Element) -> tuple[int, Alignment]:
    """Align two trees whose roots correspond, returning the number of matched node pairs and the alignment."""
    shape_index = _ShapeIndex()
    return shape_index.match(shape_index.number(left), shape_index.number(right))


def merge(template: Slot, other: Slot) -> Slot:
    """Merge `other` into `template` in place and return it. Unmatched slots keep their relative positions."""
    _merge_slots(template, other, align(template, other)[1])
    return template


def dumps(template: Slot) -> str:
    """Serialise a template to JSON."""

    def encode_slot(slot: Slot) -> list:
        tallies = (
            [tally.plain_chars, list(tally.texts.items())]
            for tally in (slot.own, slot.pooled)
        )
        return [
            slot.label,
            slot.pages,
            *tallies,
            [encode_slot(child) for child in slot.children],
        ]

    return json.dumps(encode_slot(template), separators=(",", ":"))


def loads(text: str, with_texts: bool = True) -> Slot:
    """Deserialise a template written by `dumps`, omitting text statistics if `with_texts` is false."""

    def decode_tally(plain_chars: int, texts: list) -> Tally:
        return (
            Tally(plain_chars, {key: tuple(counts) for key, counts in texts})
            if with_texts
            else Tally(0, {})
        )

    def decode_slot(
        label: str, pages: int, own: list, pooled: list, children: list
    ) -> Slot:
        return Slot(
            label,
            pages,
            decode_tally(*own),
            decode_tally(*pooled),
            [decode_slot(*child) for child in children],
        )

    return decode_slot(*json.loads(text))


class _ShapeIndex:
    """Assigns the same id to subtrees that differ only in text, so that matches can be memoised by shape."""

    def __init__(self) -> None:
        self._numbers: dict[tuple, int] = {}
        self._labels: list[str] = []
        self._children: list[tuple[int, ...]] = []
        self._matches: dict[tuple[int, int], tuple[int, Alignment]] = {}

    def number(self, node: Slot | Element) -> int:
        child_ids = tuple(map(self.number, node.children))
        shape_id = self._numbers.setdefault((node.label, child_ids), len(self._labels))
        if shape_id == len(self._labels):
            self._labels.append(node.label)
            self._children.append(child_ids)
        return shape_id

    def match(self, left: int, right: int) -> tuple[int, Alignment]:
        left_ids = self._children[left]
        right_ids = self._children[right]
        if not left_ids or not right_ids:
            return 1, []
        if (left, right) not in self._matches:
            child_matches = [
                (i, j, *self.match(left_ids[i], right_ids[j]))
                for i, j in _max_weight_matching(left_ids, right_ids, self._weight)
            ]
            self._matches[left, right] = 1 + sum(pair[2] for pair in child_matches), [
                (i, j, pairs) for i, j, _, pairs in child_matches
            ]
        return self._matches[left, right]

    def _weight(self, left: int, right: int) -> int:
        return (
            self.match(left, right)[0]
            if self._labels[left] == self._labels[right]
            else 0
        )


def _max_weight_matching(
    left: Sequence[int], right: Sequence[int], weight: Callable[[int, int], int]
) -> Iterator[tuple[int, int]]:
    """Yield the index pairs of the maximum-weight, order-preserving matching of two sequences of shape ids."""
    # Identical shapes are always an optimal match, so the common prefix needs no search.
    prefix_length = 0
    while (
        prefix_length < min(len(left), len(right))
        and left[prefix_length] == right[prefix_length]
    ):
        yield prefix_length, prefix_length
        prefix_length += 1
    left = left[prefix_length:]
    right_reversed = right[prefix_length:][::-1]
    if not left or not right_reversed:
        return
    shape_to_index = {
        shape: index for index, shape in enumerate(dict.fromkeys(right_reversed))
    }
    shape_indices = np.array([shape_to_index[shape] for shape in right_reversed])
    # Fill the dynamic programming table backwards, keeping two traceback bits per cell: match and skip left.
    best_scores = np.zeros(len(right_reversed) + 1, np.int32)
    traceback_bits = []
    prev_shape = None
    for shape in reversed(left):
        if shape != prev_shape:
            weights = np.array(
                [weight(shape, other) for other in shape_to_index], np.int32
            )[shape_indices]
            prev_shape = shape
        match_scores = best_scores[:-1] + weights
        row = np.maximum.accumulate(np.maximum(match_scores, best_scores[1:]))
        traceback_bits.append(
            np.packbits(
                [(row == match_scores) & (weights > 0), row == best_scores[1:]], axis=1
            )
        )
        best_scores[1:] = row
    j = len(right_reversed) - 1
    for i, row_bits in enumerate(reversed(traceback_bits), prefix_length):
        is_match, skip_left = np.unpackbits(row_bits, axis=1)
        while j >= 0 and not is_match[j] and not skip_left[j]:
            j -= 1
        if j >= 0 and is_match[j]:
            yield i, len(right) - 1 - j
            j -= 1


def _tally_blocks(blocks: Iterable[Block]) -> Tally:
    texts = {text_key(block.text): (1, block.plain_chars) for block in blocks}
    return Tally(sum(chars for _, chars in texts.values()), texts)


def _merge_slots(slot: Slot, other: Slot, alignment: Alignment) -> None:
    """Recursively merge `other` into the matching `slot` in place."""
    slot.pages += other.pages
    slot.own.add(other.own)
    slot.pooled.add(other.pooled)
    children, left_start, right_start = [], 0, 0
    for i, j, child_alignment in alignment:
        _merge_slots(slot.children[i], other.children[j], child_alignment)
        children += [
            *slot.children[left_start:i],
            *other.children[right_start:j],
            slot.children[i],
        ]
        left_start, right_start = i + 1, j + 1
    slot.children = children + slot.children[left_start:] + other.children[right_start:]
