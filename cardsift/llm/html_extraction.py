"""Extract the main content of web pages using per-host wrapper induction.

A host's wrapper separates its template from its data by recording which texts are constant, which
slots are mostly links, and which subtree usually has the most text. The article is extracted from
the slots of that subtree.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache, partial, reduce
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsift.llm.html_tokens import HEADINGS, TEXT_TAG, ContentHint, Node, parse_page
from cardsift.llm.tasks import slice_batches
from cardsift.llm.wrappers import (
    MIN_TEMPLATE_PAGES,
    REPEAT,
    Term,
    mark_constants,
    iter_nodes_with_path_hash,
    wording,
)
from cardsift.skew import repartition_small_input, join_lookup
from cardsift.sources.scratch import materialize
from cardsift.workers import RecordBatches, map_batches

_WRAPPER_SCHEMA = "host string, wrapper binary"
_SHARED_COLUMNS = ("places", "constants")
# A host's partial wrappers are merged in up to this many salted tasks, then in one final task.
_NUM_SALTS = 32
_INFERENCE_SLICE_BYTES = 16 << 20
# Maximum number of rare paths in a host's wrapper, on top of all paths that may hold template text.
_RARE_PLACES = 1500
# Minimum share of the text among its siblings for a subtree to be selected as the article
# container. The lower threshold applies to subtrees marked up as the article.
_DOMINANT_SHARE, _MARKED_SHARE = 2 / 3, 1 / 4
_MENU_LINK_DENSITY = 0.7
# A text is constant if it is on half of a host's pages and on this share of pages with its path.
_CONSTANT_RATIO_THRESHOLD = 0.8
# These tags label the content after them and are kept with it, even if identical in every article.
_CAPTION_TAGS = HEADINGS | {"caption", "dt", "th", "thead"}
_CONTAINER_TAGS = frozenset(
    "article center div form main section table tbody td tr".split()
)
_LIST_TAGS = frozenset({"div", "dl", "ol", "section", "table", "ul"})


def _extract_host() -> Column:
    host = F.regexp_extract(
        "url", r"^\s*(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#]*@)?([^/?#:]+)", 1
    )
    return F.coalesce(F.lower(host), F.lit("")).alias("host")


def _html_or_empty() -> Column:
    return F.coalesce("html", F.lit("")).alias("html")


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """Infer a serialized ``wrapper`` for each ``host`` from the structure its pages share.

    Every page is aligned map-side. Wrapper size grows with the host's template but not with its
    page count, however irregular the pages are.
    """

    def align_pages(batches: RecordBatches) -> RecordBatches:
        for batch in slice_batches(batches, "html", _INFERENCE_SLICE_BYTES):
            hosts, merged = batch["host"].to_pylist(), []
            sorted_indexes = sorted(range(len(hosts)), key=hosts.__getitem__)
            for host, (*rows,) in groupby(sorted_indexes, key=hosts.__getitem__):
                paths, constants = (
                    set(batch[c][rows[0]].as_py() or ()) for c in _SHARED_COLUMNS
                )
                parsed = (parse_page(batch["html"][row].as_py()) for row in rows)
                marked = (mark_constants(page, constants) for page in parsed)
                wrapper = reduce(
                    Term.absorb, (Term.of_page(page).within(paths) for page in marked)
                )
                wrapper.constants = sorted(constants)
                merged.append({"host": host, "wrapper": wrapper.pack()})
            yield pa.RecordBatch.from_pylist(merged)

    def merge_wrappers(batches: RecordBatches, is_final: bool) -> RecordBatches:
        rows = (row for batch in batches for row in batch.to_pylist())
        for host, host_rows in groupby(rows, key=itemgetter("host")):
            wrapper = reduce(
                Term.absorb, (Term.unpack(row["wrapper"]) for row in host_rows)
            )
            serialized = (wrapper.bounded() if is_final else wrapper).pack()
            yield pa.RecordBatch.from_pylist([{"host": host, "wrapper": serialized}])

    host_pages = pages.select(_extract_host(), _html_or_empty()).where(
        "host != '' AND html != ''"
    )
    host_pages = repartition_small_input(host_pages, read_from=pages)
    with_paths = join_lookup(
        host_pages, materialize(_find_shared_paths(host_pages)), "host", "left"
    )
    wrappers = map_batches(with_paths, align_pages, _WRAPPER_SCHEMA)
    for keys in (["host", F.pmod(F.xxhash64("wrapper"), F.lit(_NUM_SALTS))], ["host"]):
        partitioned = wrappers.repartition(*keys).sortWithinPartitions(
            "host", "wrapper"
        )
        wrappers = map_batches(
            partitioned,
            partial(merge_wrappers, is_final=len(keys) == 1),
            _WRAPPER_SCHEMA,
        )
    return wrappers


def extract_articles(pages: DataFrame, wrappers: DataFrame | None = None) -> DataFrame:
    """Return ``page_id``, ``url`` and the article ``text``, one block per line in document order.

    ``wrappers`` can be reused from an earlier crawl; by default they are inferred from ``pages``.
    Null or empty HTML and boilerplate-only pages produce empty text. A page with a missing or
    unknown host falls back to a wrapper built from itself, as does any subtree missing from its
    host's wrapper. Ties between equally weighted subtrees go to the first.
    """
    if wrappers is None:
        wrappers = materialize(infer_wrappers(pages))

    def extract_text(batches: RecordBatches) -> RecordBatches:
        load_template = lru_cache(256)(
            lambda serialized: Template(Term.unpack(serialized))
        )
        for batch in slice_batches(batches, "html"):
            texts = []
            for row in batch.select(["html", "wrapper"]).to_pylist():
                page, serialized = parse_page(row["html"]), row["wrapper"]
                template = (
                    load_template(serialized)
                    if serialized
                    else Template(Term.of_page(page))
                )
                texts.append(template.article(page))
            yield batch.select(["page_id", "url"]).append_column(
                "text", pa.array(texts)
            )

    host_pages = repartition_small_input(
        pages.select("page_id", "url", _extract_host(), _html_or_empty()),
        read_from=pages,
    )
    schema = pages.select("page_id", "url").schema.add("text", "string")
    return map_batches(
        join_lookup(host_pages, wrappers, "host", "left"), extract_text, schema
    )


def _find_shared_paths(host_pages: DataFrame) -> DataFrame:
    """Find each ``host``'s DOM paths to align (``places``) and ``constants`` from page counts.

    Any path that occurs on at least half of the pages is included, so no template text is missed.
    """

    def count_paths(batches: RecordBatches) -> RecordBatches:
        for batch in slice_batches(batches, "html"):
            counts: Counter[tuple[str, int, int]] = Counter()
            for row in batch.to_pylist():
                nodes, host = (
                    iter_nodes_with_path_hash(parse_page(row["html"])),
                    row["host"],
                )
                counts.update(
                    {
                        (host, path, w)
                        for path, node in nodes
                        for w in (0, wording(path, node))
                    }
                )
            columns = [
                *map(pa.array, zip(*counts, strict=True)),
                pa.array(counts.values()),
            ]
            yield pa.record_batch(columns, ["host", "place", "wording", "pages"])

    partial_counts = map_batches(
        host_pages, count_paths, "host string, place long, wording long, pages long"
    )
    totals = partial_counts.groupBy("host", "place", "wording").agg(
        F.sum("pages").alias("pages")
    )
    totals = materialize(totals.where("pages > 1"))
    path_counts = totals.where("wording = 0").drop("wording")
    cutoff = F.when(
        F.count("*") > _RARE_PLACES, F.sum("pages") / _RARE_PLACES
    ).otherwise(0)
    thresholds = path_counts.groupBy("host").agg(
        (F.max("pages") / 2).alias("half"), cutoff.alias("fitting")
    )
    shared = join_lookup(path_counts, materialize(thresholds), "host").where(
        "pages >= least(half, fitting)"
    )

    frequent_texts = totals.where(f"wording <> 0 AND pages >= {MIN_TEMPLATE_PAGES}")
    joined = shared.join(
        frequent_texts.withColumnRenamed("pages", "alike"), ["host", "place"], "left"
    )
    is_constant = F.col("alike") >= F.greatest(
        "half", _CONSTANT_RATIO_THRESHOLD * F.col("pages")
    )
    return joined.groupBy("host").agg(
        F.collect_set("place").alias("places"),
        F.collect_list(F.when(is_constant, F.col("wording"))).alias("constants"),
    )


class _AlignedNode(NamedTuple):
    """A DOM node with its wrapper term and weight (its typical amount of variable non-link text).

    Constant captions have no term and are emitted in full.
    """

    node: Node
    term: Term | None
    weight: float


class Template:
    """Locates and extracts the article in a page using a wrapper.

    If almost no text varies, the pages are duplicates and their shared text is the article. They
    are then extracted with ``literally=True``, which treats no text as template.
    """

    def __init__(self, wrapper: Term, literally: bool = False) -> None:
        self._wrapper = wrapper
        self._min_pages = math.inf if literally else wrapper.min_template_pages
        self._constants = frozenset(() if literally else wrapper.constants)
        self._weights: dict[int, float] = {}
        self._hardly_varies = (
            3 * self._weigh(wrapper) < wrapper.chars - wrapper.link_chars
        )
        self._literal = None if literally else Template(wrapper, literally=True)

    def article(self, page: Node) -> str:
        if self._literal and self._hardly_varies:
            return self._literal.article(page)
        region = _AlignedNode(mark_constants(page, self._constants), self._wrapper, 0)
        in_main = False
        while region.node.tag != "article":
            in_main |= region.node.tag == "main"
            parts = self._candidates(
                self._parts(region), in_main, is_page=region.node is page
            )
            if not (dominant := self._dominant(parts)):
                break
            region = dominant
        else:
            parts = self._parts(region, in_article=True)
        return "\n".join(self._blocks(parts, in_article=region.node.tag == "article"))

    def _is_fixed(self, term: Term) -> bool:
        return term.digest is not None and term.pages >= self._min_pages

    def _weigh(self, term: Term) -> int:
        """Recursively record term weights and return this term's total over all its matches."""

        def count_variable_chars(subterm: Term) -> int:
            return (
                subterm.chars
                - subterm.link_chars
                - subterm.constant_chars * bool(self._constants)
            )

        total = count_variable_chars(term)
        for child in term.inner:
            total += self._weigh(child) - count_variable_chars(child)
        total *= not self._is_fixed(term)
        self._weights[id(term)] = total / max(term.count, 1)
        return total

    def _parts(
        self, parent: _AlignedNode, in_article: bool = False
    ) -> list[_AlignedNode]:
        """Align children, dropping boilerplate, template text and (outside articles) link lists."""
        nodes = parent.node.children
        parts = []
        captions = []
        for node, matched_term in zip(nodes, parent.term.match(nodes), strict=True):
            term = matched_term or Term.of_page(node)
            stats = term if term.chars else node
            is_menu = (
                node.tag in _LIST_TAGS
                and stats.link_chars > _MENU_LINK_DENSITY * stats.chars
            )
            is_menu &= not (in_article or node.has_headline or node.has_article)
            is_fixed = self._is_fixed(term) and term.digest == Term.of_page(node).digest
            if node.is_furniture or is_menu:
                captions = []
            elif is_fixed or _is_all_constant(node):
                captions = (
                    [*captions, _AlignedNode(node, None, 0)]
                    if _is_caption(node)
                    else []
                )
            else:
                weight = self._weights.get(id(term)) if term.chars else None
                parts += [*captions, _AlignedNode(node, term, weight or node.own_chars)]
                captions = []
        return parts

    def _candidates(
        self, parts: list[_AlignedNode], in_main: bool, is_page: bool
    ) -> list[_AlignedNode]:
        """Filter out parts that are peripheral to an article in a sibling part.

        A part flagged only by a suspect name is kept if it has most of the variable text or sits
        among the article's paragraphs. Outside ``<main>``, standalone text and repeated records
        (such as user comments) next to a titled article are dropped.
        """
        total_weight = sum(part.weight for part in parts)
        if is_page or all(part.node.tag in _CONTAINER_TAGS for part in parts):
            parts = [
                part
                for part in parts
                if part.node.hint is not ContentHint.SUSPECT
                or 2 * part.weight >= total_weight
                or part.node.has_article
                or part.node.has_headline
            ]
        if in_main or any(
            part.node.has_article or part.node.tag in HEADINGS for part in parts
        ):
            return parts
        titled = (
            part
            for part in parts
            if part.node.has_heading and self._has_running_text(part)
        )
        if not (article := next(titled, None)):
            return parts
        return [
            part
            for part in parts
            if part is article or not _is_aside(part.node, part.term)
        ]

    def _dominant(self, parts: list[_AlignedNode]) -> _AlignedNode | None:
        """Return the part that contains the whole article, or None if no single part does."""
        total_weight = sum(part.weight for part in parts)
        article_parts = [
            part
            for part in parts
            if part.node.has_article
            and (part.node.has_headline or part.weight >= _MARKED_SHARE * total_weight)
        ]
        if article_parts:
            return max(
                article_parts,
                key=lambda part: (part.node.has_headline, part.node.chars),
            )
        best = max(parts, key=lambda part: part.weight, default=None)
        if (
            not best
            or best.node.tag not in _CONTAINER_TAGS
            or best.weight < _DOMINANT_SHARE * total_weight
        ):
            return None
        siblings = [part for part in parts if part is not best]
        siblings_have_text = any(
            self._has_running_text(part, headings=True) for part in siblings
        )
        return None if siblings_have_text else best

    def _has_running_text(self, part: _AlignedNode, headings: bool = False) -> bool:
        """Check for text other than template, boilerplate or links, optionally counting headings."""
        node = part.node
        if part.term is None or (node.tag in HEADINGS and not headings):
            return headings
        if node.tag == TEXT_TAG:
            return node.link_chars <= _MENU_LINK_DENSITY * node.chars
        child_results = (
            self._has_running_text(child, headings) for child in self._parts(part)
        )
        return node.tag == "h1" or any(child_results)

    def _blocks(self, parts: list[_AlignedNode], in_article: bool) -> Iterator[str]:
        for part in parts:
            if part.term is None or part.node.tag == TEXT_TAG:
                yield from _iter_texts(part.node)
            else:
                yield from self._blocks(self._parts(part, in_article), in_article)


def _iter_texts(node: Node) -> Iterator[str]:
    if node.tag == TEXT_TAG:
        yield node.text
    for child in node.children if not node.is_furniture else ():
        yield from _iter_texts(child)


def _is_all_constant(node: Node) -> bool:
    if node.tag == TEXT_TAG:
        return node.is_constant
    return all(child.is_furniture or _is_all_constant(child) for child in node.children)


def _is_caption(node: Node) -> bool:
    return node.tag in _CAPTION_TAGS or (
        node.tag == "tr" and node.children[0].tag == "th"
    )


def _is_aside(node: Node, term: Term | None) -> bool:
    """Check whether a node is a single text in generic containers or a list of repeated records."""
    children = [child for child in node.children if child.tag not in HEADINGS]
    if node.tag in ("center", "div") and len(node.children) == 1 and children:
        [child_term] = term.match(children) if term else [None]
        if children[0].tag == TEXT_TAG or _is_aside(children[0], child_term):
            return True
    if not children or any(child.tag not in ("div", "li") for child in children):
        return False
    is_repeated = len(children) > 1 or (
        term and any(t.label == REPEAT for t in term.children)
    )
    has_same_label = len({child.label for child in children}) == 1
    return bool(is_repeated and has_same_label) and not any(
        child.has_heading or len(child.children) < 2 for child in children
    )
