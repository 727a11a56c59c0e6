"""Wrapper induction: learn a site's template by aligning the DOM trees of its pages.

Pages are merged into one tree of *slots* by simple tree matching (Yang, 1991; Zhai and Liu, 2005).
Siblings of the same shape, such as an article's paragraphs, share a slot. Text that nearly every
page has in the same slot is template; text that varies between pages is content. Ads and reader
comments also vary, so elements that the markup identifies as boilerplate are excluded first.
An article or main zone in the markup is only a hint, which is validated against the varying text.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from itertools import chain
from math import fsum
from typing import NamedTuple

from reelmart.llm.dom import Element, Text, parse

_BOILERPLATE_SHARE = 0.9
_MAX_LINK_SHARE = 0.6
_MIN_PAGES = 2

# Two articles may share a line by chance, so require this many pages to classify it as template.
_MIN_PAGES_IN_ARTICLE = 5

# Prose tags, as opposed to layout containers. The page root does not count as a container.
_PROSE_TAGS = frozenset("blockquote h1 h2 h3 h4 h5 h6 li ol p page pre ul".split())

# Markup zones that may contain all of a page's content, narrowest first.
_CONTENT_HINTS = ({"article"}, {"article", "main"})


@dataclass(frozen=True, slots=True, eq=False)
class SubtreeShape:
    """The structure of a subtree, with its children deduplicated. Instances are interned."""

    label: str
    children: tuple[SubtreeShape, ...] = ()


@dataclass(slots=True, eq=False)
class WrapperNode:
    """A slot in the wrapper tree, with text statistics from the aligned pages."""

    label: str
    children: list[WrapperNode] = field(default_factory=list)
    alignments: dict[SubtreeShape, dict[SubtreeShape, WrapperNode]] = field(
        default_factory=dict
    )
    pages_by_text: Counter[str] = field(default_factory=Counter)
    n_pages: int = 0
    n_chars: int = 0
    n_link_chars: int = 0

    def slots_for(self, shape: SubtreeShape) -> dict[SubtreeShape, WrapperNode]:
        """Map each child of ``shape`` to a slot, creating slots for unmatched children."""
        if shape not in self.alignments:
            alignment = dict(match_children(self.children, shape.children)[1])
            positions = {slot: position for position, slot in enumerate(self.children)}
            position = -1
            for child in shape.children:
                slot = alignment.setdefault(child, WrapperNode(child.label))
                position = positions.setdefault(slot, position)
            self.children, self.alignments[shape] = (
                sorted(positions, key=positions.get),
                alignment,
            )
        return self.alignments[shape]

    def is_constant(self, text: Text, min_pages: int) -> bool:
        """Check if the text is on nearly all pages using this slot, and at least ``min_pages``."""
        return self.pages_by_text[text.content] >= max(
            min_pages, _BOILERPLATE_SHARE * self.n_pages
        )


def match_children(
    slots: Sequence[WrapperNode], shapes: Sequence[SubtreeShape]
) -> tuple[int, list[tuple[SubtreeShape, WrapperNode]]]:
    """Return the size and top-level pairs of the maximum ordered matching of two forests.

    Uses simple tree matching. Only siblings with equal labels can match, so only those are visited,
    regardless of their distance. Ties are broken in favour of the earliest slots.
    """
    if not slots or not shapes:
        return 0, []
    indices_by_label: dict[str, list[int]] = {}
    for j, shape in enumerate(shapes):
        indices_by_label.setdefault(shape.label, []).append(j)

    # A matching is a tuple of its size, its last pair's negated indices and the previous matching.
    # `best` is a Fenwick tree for querying the largest matching within any prefix of `shapes`.
    best: list[tuple] = [(0, 0, 0, None)] * (len(shapes) + 1)

    def query_prefix_max(n_shapes: int) -> tuple:
        result = best[0]
        while n_shapes:
            result = max(result, best[n_shapes])
            n_shapes = n_shapes & (n_shapes - 1)
        return result

    for i, slot in enumerate(slots):
        for j in reversed(indices_by_label.get(slot.label, ())):
            previous = query_prefix_max(j)
            size = 1 + match_children(slot.children, shapes[j].children)[0]
            matching = (previous[0] + size, -i, -j, previous)
            node = j + 1
            while node < len(best) and matching > best[node]:
                best[node] = matching
                node += node & -node

    matching = query_prefix_max(len(shapes))
    n_matched, pairs = matching[0], []
    while matching[0]:
        _, i, j, matching = matching
        pairs.append((shapes[-j], slots[-i]))
    return n_matched, pairs


class _Block(NamedTuple):
    """A text block with its slot, layout container and markup zone."""

    text: Text
    slot: WrapperNode
    box: Element | None
    zone: str
    is_headline: bool

    def is_link(self) -> bool:
        is_link_dense = self.text.link_chars > _MAX_LINK_SHARE * len(self.text.content)
        in_menu = self.slot.n_link_chars > _MAX_LINK_SHARE * self.slot.n_chars
        return in_menu or (is_link_dense and not self.zone)

    def goes_with(self, zones: set[str]) -> bool:
        return self.zone in zones or (self.is_headline and self.zone == "main")


def extract_main_texts(pages: Sequence[str]) -> list[str]:
    """Extract the main content of each page from one site, joining blocks with single spaces."""
    wrapper = _Wrapper()
    aligned_pages = [wrapper.add(parse(page)) for page in pages]
    filtered_pages = [
        [block for block in blocks if not block.is_link()] for blocks in aligned_pages
    ]
    weights = _mean_varying_chars(filtered_pages)
    flagged_pages = [
        _flag_article_blocks(_filter_by_content_hint(blocks, weights))
        for blocks in filtered_pages
    ]

    # If most of the article text is constant, the pages are duplicates of a single article.
    char_counts: Counter[bool] = Counter()
    for (text, slot, *_), in_article in chain.from_iterable(flagged_pages):
        char_counts[slot.is_constant(text, _MIN_PAGES_IN_ARTICLE)] += in_article * len(
            text.content
        )
    are_duplicates = char_counts[True] > 2 * char_counts[False]

    def is_template(block: _Block, in_article: bool) -> bool:
        if in_article:
            return not are_duplicates and block.slot.is_constant(
                block.text, _MIN_PAGES_IN_ARTICLE
            )
        return block.slot.is_constant(block.text, _MIN_PAGES)

    return [
        " ".join(
            block.text.content
            for block, in_article in page
            if not is_template(block, in_article)
        )
        for page in flagged_pages
    ]


def _mean_varying_chars(pages: list[list[_Block]]) -> dict[WrapperNode, float]:
    """Return each slot's mean length of varying text, over the pages that use the slot."""
    n_chars: Counter[WrapperNode] = Counter()
    for text, slot, *_ in chain.from_iterable(pages):
        n_chars[slot] += 0 if slot.is_constant(text, _MIN_PAGES) else len(text.content)
    n_pages = Counter(
        slot for blocks in pages for slot in {block.slot for block in blocks}
    )
    return {slot: n_chars[slot] / n for slot, n in n_pages.items()}


def _filter_by_content_hint(
    blocks: list[_Block], weights: dict[WrapperNode, float]
) -> list[_Block]:
    """Return the blocks of the narrowest hint confirmed by the varying text, or else all blocks.

    A zone with the page's headline must have at least the weight of the text known to vary outside
    it. Any other zone may be a teaser, so no text outside it may be known to vary, and it must have
    at least the weight of the outside slots that occur on too few pages to compare.
    """
    varying_blocks = [block for block in blocks if weights[block.slot]]
    headline_zones = {block.zone for block in varying_blocks if block.is_headline}
    for zones in _CONTENT_HINTS:
        inside_weight = fsum(
            map(
                weights.get,
                {block.slot for block in varying_blocks if block.zone in zones},
            )
        )
        outside_slots = {
            block.slot for block in varying_blocks if not block.goes_with(zones)
        }
        comparable_weight = fsum(
            weights[slot] for slot in outside_slots if slot.n_pages >= _MIN_PAGES
        )
        if headline_zones and headline_zones <= zones:
            is_confirmed = inside_weight >= comparable_weight
        else:
            is_confirmed = not comparable_weight and inside_weight >= fsum(
                map(weights.get, outside_slots)
            )
        if inside_weight and is_confirmed:
            return [block for block in blocks if block.goes_with(zones)]
    return blocks


def _flag_article_blocks(blocks: list[_Block]) -> list[tuple[_Block, bool]]:
    """Flag blocks that are in the article zone or share a container with varying text."""
    containers = {
        b.box for b in blocks if b.box and not b.slot.is_constant(b.text, _MIN_PAGES)
    }
    return [
        (block, block.zone == "article" or block.box in containers) for block in blocks
    ]


def _page_signature(blocks: list[_Block]) -> tuple[str, ...]:
    """Return a page's deduplication key.

    Uses the texts of a zone containing the headline and most of the text, or else all texts.
    """
    n_chars = sum(len(block.text.content) for block in blocks)
    headline_zones = {block.zone for block in blocks if block.is_headline}
    for zones in _CONTENT_HINTS:
        texts = tuple(block.text.content for block in blocks if block.zone in zones)
        if (
            headline_zones
            and headline_zones <= zones
            and 2 * sum(map(len, texts)) > n_chars
        ):
            return texts
    return tuple(block.text.content for block in blocks)


class _Wrapper:
    """The merged tree of the pages added so far."""

    def __init__(self) -> None:
        self._root, self._text_shape = WrapperNode("page"), SubtreeShape("#text")
        self._shapes: dict[tuple, SubtreeShape] = {}
        self._seen: set[tuple[str, ...]] = set()

    def add(self, page: Element) -> list[_Block]:
        """Align a page and return its candidate content: all text outside boilerplate elements.

        Duplicates of earlier pages do not update the slot statistics.
        """
        shapes: dict[Element, SubtreeShape] = {}
        self._measure(page, shapes)
        blocks = list(self._place(page, self._root, shapes, None, ""))

        signature = _page_signature(blocks)
        if signature not in self._seen:
            self._seen.add(signature)
            for text, slot, *_ in blocks:
                slot.n_chars += len(text.content)
                slot.n_link_chars += text.link_chars
            for slot, content in {(block.slot, block.text.content) for block in blocks}:
                slot.pages_by_text[content] += 1
            for slot in {block.slot for block in blocks}:
                slot.n_pages += 1
        return blocks

    def _measure(self, element: Element, shapes: dict[Element, SubtreeShape]) -> None:
        """Compute the shape of each element in a subtree and store it in ``shapes``."""
        for child in element.children:
            if isinstance(child, Element):
                self._measure(child, shapes)
        child_shapes = (
            shapes.get(child, self._text_shape) for child in element.children
        )
        key = (element.label, tuple(dict.fromkeys(child_shapes)))
        if key not in self._shapes:
            self._shapes[key] = SubtreeShape(*key)
        shapes[element] = self._shapes[key]

    def _place(
        self,
        element: Element,
        slot: WrapperNode,
        shapes: dict[Element, SubtreeShape],
        container: Element | None,
        zone: str,
    ) -> Iterator[_Block]:
        """Yield a subtree's text blocks in document order, skipping boilerplate elements."""
        if element.role == "furniture" or (element.role == "header" and not zone):
            return
        tag = element.label.partition(" ")[0]
        container = container if tag in _PROSE_TAGS else element
        if element.role in ("article", "main") and zone != "article":
            zone = element.role
        child_slots = slot.slots_for(shapes[element])
        for child in element.children:
            if isinstance(child, Text):
                yield _Block(
                    child, child_slots[self._text_shape], container, zone, tag == "h1"
                )
            else:
                yield from self._place(
                    child, child_slots[shapes[child]], shapes, container, zone
                )
