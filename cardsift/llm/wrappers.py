"""Wrapper induction: infer union-free regular expressions over page tokens by aligning pages.

Based on RoadRunner (Crescenzi, Mecca and Merialdo, 2001). The initial wrapper matches only the first
page. Each subsequent page is aligned with it, and every mismatch generalises it:

- different texts at the same position become a *text slot*;
- tags that occur a different number of times become a *repeated* group, ``(...)+``;
- any other tags missing from one side become *optional*, ``...?``.

Two wrappers can be aligned the same way, so a large site's pages can be split across many tasks.
Alignment has no size limit. To keep a wrapper small, nodes too rare to be part of the template can
be pruned beforehand by *path hash* (``place``): the hash of the labels from the root to the node.

A single page with different text turns that text into a slot. A wrapper therefore also lists its
*constants*: texts found at the same path on nearly all pages, whichever term they were aligned with.
"""

from __future__ import annotations

import json
import zlib
from collections import Counter
from collections.abc import Collection, Container, Iterator, Sequence
from dataclasses import dataclass, field
from difflib import SequenceMatcher
from itertools import groupby

import xxhash

from cardsift.llm.html_tokens import TEXT_TAG, Node

REPEAT = "+"
# A final wrapper with more terms than this is compacted.
_MAX_TERMS = 1500
# Fixed text counts as template only if it is on at least this many pages and at least half of all.
MIN_TEMPLATE_PAGES = 4


@dataclass(slots=True)
class Term:
    """An element, text or repeated group, with statistics aggregated over its matches.

    ``digest`` is the content hash if all matches had the same content, otherwise None. ``count`` is
    the number of matches; ``pages`` excludes repeats within a page. The totals and digest include
    pruned children. Only the root term has ``constants``, and ``constant_chars`` counts their
    characters outside links.
    """

    label: str
    children: list[Term] = field(default_factory=list)
    optional: bool = False
    digest: int | None = None
    count: int = 0
    chars: int = 0
    link_chars: int = 0
    pages: int = 1
    constant_chars: int = 0
    constants: Sequence[int] = ()

    @classmethod
    def of_page(cls, node: Node) -> Term:
        """Build a single-page wrapper, without descending into nodes marked up as boilerplate."""
        if node.is_furniture:
            return cls(node.label, digest=0, count=1)
        if node.tag == TEXT_TAG:
            digest = xxhash.xxh3_64_intdigest(node.text.encode())
            constant_chars = node.own_chars * node.is_constant
            return cls(
                TEXT_TAG,
                [],
                False,
                digest,
                1,
                node.chars,
                node.link_chars,
                1,
                constant_chars,
            )
        term = cls(node.label, [cls.of_page(child) for child in node.children], count=1)
        term.digest = hash(tuple(child.digest for child in term.children))
        for child in term.children:
            term.chars += child.chars
            term.link_chars += child.link_chars
            term.constant_chars += child.constant_chars
        return term

    @classmethod
    def unpack(cls, packed: bytes) -> Term:
        return json.loads(
            zlib.decompress(packed), object_hook=lambda fields: cls(**fields)
        )

    def pack(self) -> bytes:
        def to_dict(term: Term) -> dict[str, object]:
            return {name: getattr(term, name) for name in Term.__slots__}

        return zlib.compress(json.dumps(self, default=to_dict).encode())

    @property
    def members(self) -> list[Term]:
        """The body of a repeated group, or a list containing only this term."""
        return self.children if self.label == REPEAT else [self]

    @property
    def inner(self) -> list[Term]:
        """The children, with each repeated group replaced by its body."""
        return _flatten_members(self.children)

    @property
    def min_template_pages(self) -> float:
        """The minimum number of pages a text must appear on to count as template."""
        return max(MIN_TEMPLATE_PAGES, self.count / 2)

    def __str__(self) -> str:
        """Format the expression, with ``#text`` for a slot and ``#fixed`` for fixed text."""
        body = " ".join(map(str, self.children))
        if self.label == TEXT_TAG:
            expression = TEXT_TAG if self.digest is None else "#fixed"
        else:
            expression = (
                f"({body})+" if self.label == REPEAT else f"{self.label}[{body}]"
            )
        return expression + "?" * self.optional

    def absorb(self, other: Term) -> Term:
        """Generalise this term in place to also match ``other``, which must not be reused."""
        self.count += other.count
        self.pages += other.pages
        self.chars += other.chars
        self.link_chars += other.link_chars
        self.constant_chars += other.constant_chars
        self.optional |= other.optional
        if self.digest != other.digest:
            self.digest = None
        if self.label == REPEAT:
            self.children = _build_repeat_group([self, other]).children
        elif self.children or other.children:
            self.children = _align(self.children, other.children)
        return self

    def within(self, kept: Container[int], place: int = 0) -> Term:
        """Prune this single-page wrapper in place to the terms whose path hash is in ``kept``."""
        child_paths = (
            (child, _hash_path(place, child.label)) for child in self.children
        )
        self.children = [
            child.within(kept, path) for child, path in child_paths if path in kept
        ]
        return self

    def bounded(self) -> Term:
        """Compact an oversized final wrapper by grouping runs of terms too rare to be template."""
        if sum(1 for _ in _walk(self)) > _MAX_TERMS:
            _clear_rare_digests(self, self.min_template_pages)
        return self

    def match(self, nodes: list[Node]) -> Iterator[Term | None]:
        """Yield the matching term for each of an element's children, or None if unmatched."""
        labels = {member.label for member in self.inner}
        matches = self._match_known([node for node in nodes if node.label in labels])
        return (next(matches) if node.label in labels else None for node in nodes)

    def _match_known(self, nodes: list[Node]) -> Iterator[Term | None]:
        terms = self.children
        # Match the fixed suffix first, or a group with the same tags would greedily consume it.
        n_suffix = 0
        if any(term.label == REPEAT for term in terms[:-1]):
            n_suffix = _common_prefix_length(
                terms[::-1], [Term.of_page(node) for node in reversed(nodes)]
            )
        stop, position = len(terms) - n_suffix, 0
        for node in nodes[: len(nodes) - n_suffix]:
            candidates = (
                (i, member)
                for i in range(position, stop)
                for member in terms[i].members
            )
            i, matched = next(
                (pair for pair in candidates if pair[1].label == node.label), (0, None)
            )
            if matched:
                position = i + (terms[i].label != REPEAT)
            yield matched
        yield from terms[stop:]


def iter_nodes_with_path_hash(page: Node) -> Iterator[tuple[int, Node]]:
    """Yield ``(path_hash, node)`` for each node in the page's wrapper. The root's hash is 0."""
    stack = [(0, page)]
    while stack:
        path_hash, node = stack.pop()
        yield path_hash, node
        if not node.is_furniture:
            stack += [
                (_hash_path(path_hash, child.label), child) for child in node.children
            ]


def wording(place: int, node: Node) -> int:
    """Hash the node's text together with its path hash. Return 0 for an element."""
    return _hash_path(place, node.text) if node.text else 0


def mark_constants(page: Node, constants: Collection[int]) -> Node:
    """Set ``is_constant`` on text nodes whose ``wording`` hash is in ``constants``; return the page."""
    for path_hash, node in iter_nodes_with_path_hash(page) if constants else ():
        node.is_constant = wording(path_hash, node) in constants
    return page


def _hash_path(parent_hash: int, label: str) -> int:
    return xxhash.xxh3_64_intdigest(label.encode(), parent_hash) >> 1


def _walk(term: Term) -> Iterator[Term]:
    stack = [term]
    while stack:
        yield (term := stack.pop())
        stack += term.children


def _clear_rare_digests(term: Term, min_pages: float) -> None:
    runs = groupby(
        term.children, lambda child: all(m.pages < min_pages for m in child.members)
    )
    term.children = []
    for is_rare, (*run,) in runs:
        term.children += [_group_adjacent(run)] if is_rare and len(run) > 1 else run
    for member in term.inner:
        if member.pages < min_pages:
            member.digest = None
        _clear_rare_digests(member, min_pages)


def _flatten_members(terms: list[Term]) -> list[Term]:
    return [member for term in terms for member in term.members]


def _align(left: list[Term], right: list[Term]) -> list[Term]:
    """Merge two sequences into one matching both, anchored on their common prefix and suffix."""
    labels = [term.label for term in left]
    if labels == [term.label for term in right] and REPEAT not in labels:
        return _merge_pairwise(left, right)
    head = _common_prefix_length(left, right)
    tail = _common_prefix_length(left[head:][::-1], right[head:][::-1])
    middle = _resolve_mismatch(
        left[head : len(left) - tail], right[head : len(right) - tail]
    )
    suffix = _merge_pairwise(left[len(left) - tail :], right[len(right) - tail :])
    return [*_merge_pairwise(left[:head], right[:head]), *middle, *suffix]


def _common_prefix_length(left: list[Term], right: list[Term]) -> int:
    """Count the leading terms that match unambiguously, by equal content or a unique label."""
    label_counts = Counter(member.label for member in _flatten_members(left + right))
    for i, (term, other) in enumerate(zip(left, right, strict=False)):
        same_content = term.digest is not None and term.digest == other.digest
        if term.label != other.label or not (
            same_content or label_counts[term.label] == 2
        ):
            return i
    return min(len(left), len(right))


def _merge_pairwise(left: list[Term], right: list[Term]) -> list[Term]:
    return [term.absorb(other) for term, other in zip(left, right, strict=True)]


def _resolve_mismatch(left: list[Term], right: list[Term]) -> list[Term]:
    """Resolve a mismatch with repeated groups where possible, and mark unmatched terms optional."""
    sides = [left, right]
    counts = [
        Counter(member.label for member in _flatten_members(side)) for side in sides
    ]
    repeated_labels = {
        term.children[0].label for term in left + right if term.label == REPEAT
    }
    repeated_labels |= {
        label
        for label, max_count in (counts[0] | counts[1]).items()
        if max_count > 1 and counts[0][label] != counts[1][label]
    }
    group_keys: dict[str, str] = {}
    # Only use labels on both sides: a side without the label gives no evidence of repetition.
    for label in sorted(repeated_labels.intersection(*counts)):
        if label not in group_keys:
            group_keys |= dict.fromkeys(_collapse_repeats(sides, label), REPEAT + label)

    keys = [
        [group_keys.get(term.members[0].label, term.label) for term in side]
        for side in sides
    ]
    if keys[0] == keys[1]:
        return _merge_pairwise(*sides)
    merged = []
    for opcode, *bounds in SequenceMatcher(None, *keys, autojunk=False).get_opcodes():
        left_terms = sides[0][slice(*bounds[:2])]
        right_terms = sides[1][slice(*bounds[2:])]
        if opcode == "equal":
            merged += _merge_pairwise(left_terms, right_terms)
        else:
            for term in left_terms + right_terms:
                term.optional = True
                merged.append(term)
    return merged


def _collapse_repeats(sides: list[list[Term]], label: str) -> set[str]:
    """On each side, collapse all occurrences of a label and the terms between them into one group."""
    labels, n_labels = {label}, 0
    while n_labels < len(labels):
        n_labels, spans = len(labels), []
        for side in sides:
            candidates = (
                (i, member) for i, term in enumerate(side) for member in term.members
            )
            indices = [i for i, member in candidates if member.label in labels]
            spans.append(slice(indices[0], indices[-1] + 1) if indices else slice(0))
            labels.update(member.label for member in _flatten_members(side[spans[-1]]))
    for side, span in zip(sides, spans, strict=True):
        if side[span]:
            side[span] = [_group_adjacent(side[span])]
    return labels


def _group_adjacent(run: list[Term]) -> Term:
    """Group adjacent terms. They come from the same pages, so cap page counts at their maximum."""
    max_pages = max(member.pages for member in _flatten_members(run))
    group = _build_repeat_group(run)
    if len(run) > 1:
        for term in _walk(group):
            term.pages = min(term.pages, max_pages)
    return group


def _build_repeat_group(terms: list[Term]) -> Term:
    """Build a group with one member per label, each optional unless the labels strictly cycle."""
    members = _flatten_members(terms)
    optional = all(term.optional for term in terms)
    body: dict[str, Term] = {}
    for member in members:
        body[member.label] = (
            body[member.label].absorb(member) if member.label in body else member
        )
    is_periodic = [member.label for member in members] == list(body) * (
        len(members) // len(body)
    )
    is_widened = any(
        term.label == REPEAT and len(term.children) < len(body) for term in terms
    )
    if is_widened or not is_periodic:
        for member in body.values():
            member.optional = True
    return Term(REPEAT, list(body.values()), optional)
