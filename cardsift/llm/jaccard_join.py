"""An exact similarity join of documents, by the Jaccard similarity of their word shingles.

A pair is a candidate only if its prefixes share a shingle under every one of several global orders
(Rong et al., 2013). The first order's prefixes are joined, the others filter the result, and what
is left is verified on the whole sets, whose shingles are compared by 64-bit hashes. Identical texts
are one node throughout.

A set holds the distinct runs of words, with A to Z lower-cased. A text with too few words has its
whole sequence as one shingle. A null or blank text has none and links with nothing, not even with
its copies. A similarity exactly on the threshold links.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsift.llm.bitmaps import filter_by_bitmap
from cardsift.llm.documents import text_digest, text_or_empty
from cardsift.llm.prefixes import compute_shared_prefixes
from cardsift.llm.shingles import build_shingle_sets
from cardsift.llm.tasks import map_column
from cardsift.operators.graphs import connected_components
from cardsift.skew import repartition_small_input, join_lookup, get_shuffle_partitions
from cardsift.sources.scratch import materialize

# The entries of one token are compared in tiles of at most about this many on each side.
_TILE_ENTRIES = 500
# Once there are no more open pairs than this for each entry, they are all compared.
_FEW_PAIRS_PER_ENTRY = 8
# Two entries of a token fit if each leaves enough shingles for a partner of the other's size.
_LENGTH_FILTER_SQL = "size <= other_reach AND other_size <= reach"


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents link if at least ``percent`` of the shingles that either has are in both.

    More ``orders`` filter more candidates. They never change the result.
    """

    shingle_words: int = 5
    percent: int = 80
    orders: int = 3

    def __post_init__(self) -> None:
        if not (0 < self.percent <= 100 and min(self.shingle_words, self.orders) > 0):
            raise ValueError(
                "The percentage must be 1 to 100, and the other settings positive."
            )


DEFAULT_SIMILARITY_CONFIG = SimilarityConfig()


def find_similarity_groups(
    docs: DataFrame, similarity: SimilarityConfig = DEFAULT_SIMILARITY_CONFIG
) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the least ID that links lead to.

    Documents that are already connected aren't compared, so a family of near copies costs about as
    many comparisons as it has members. A null ID names a group only if it has no other.
    """
    join = _JoinTables(docs, similarity)
    return _assign_component_ids(join.members(join.roots()).drop("node"))


def count_similar_documents(
    docs: DataFrame, similarity: SimilarityConfig = DEFAULT_SIMILARITY_CONFIG
) -> DataFrame:
    """``similarity_groups`` with ``n_links``, the number of other rows that each is linked to.

    Copies and repeated rows count, but are never paired: a link between two texts weighs as many
    rows as hold the other one. Every candidate pair of different texts has to be verified, though,
    so a family of near copies costs the square of its size, shared out in tiles.
    """
    join = _JoinTables(docs, similarity)
    links = materialize(join.links().select("node", "other"))
    members = materialize(join.members(materialize(connected_components(links))))
    copies = materialize(members.where("size > 0").groupBy("node").count())
    both_ways = links.selectExpr("stack(2, node, other, other, node) AS (node, other)")
    partners = join_lookup(both_ways, copies.toDF("other", "count"), "other").drop(
        "other"
    )
    counts = partners.union(copies.selectExpr("node", "count - 1")).groupBy("node")
    counts = materialize(counts.agg(F.sum("count").alias("n_links")))
    linked = join_lookup(members, counts, "node", "left").fillna(0, ["n_links"])
    return _assign_component_ids(linked.drop("node"), "n_links")


def find_similar_pairs(
    docs: DataFrame, similarity: SimilarityConfig = DEFAULT_SIMILARITY_CONFIG
) -> tuple[DataFrame, DataFrame]:
    """Every link between different texts, and which documents have each text.

    A link has ``text_id``, ``other_text_id`` and the sizes ``n_shared`` and ``n_either``. The
    members have ``doc_id`` and ``text_id``, a number that identical texts share within this result.
    """
    join = _JoinTables(docs, similarity)
    members = join.members(None).select("doc_id", F.col("root").alias("text_id"))
    return (
        join.links().toDF("text_id", "other_text_id", "n_shared", "n_either"),
        members,
    )


def _assign_component_ids(members: DataFrame, *others: str) -> DataFrame:
    members = materialize(members)
    leaders = materialize(members.groupBy("root").agg(F.min("doc_id").alias("leader")))
    component = F.when(F.col("size") > 0, F.col("leader")).otherwise(F.col("doc_id"))
    return join_lookup(members, leaders, "root").select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        component.alias("component_id"),
        *others,
    )


class _JoinTables:
    """The stored tables that both results start from.

    ``entries`` has a row for each ``token`` in a ``node``'s first prefix. Its ``reach`` is the size
    of the largest partner with which this may be the first shared token.
    """

    def __init__(self, docs: DataFrame, similarity: SimilarityConfig):
        words = similarity.shingle_words
        percent = similarity.percent
        texts = docs.select(
            "doc_id", text_digest().alias("digest"), text_or_empty().alias("text")
        )
        self._percent = percent
        self._docs = materialize(
            texts.selectExpr("doc_id", "digest", "octet_length(text) AS n")
        )
        text_bytes = self._docs.agg(F.sum("n")).first()[0] or 0
        spread = repartition_small_input(texts, read_from=docs)
        nodes = materialize(
            compute_shared_prefixes(
                spread, text_bytes, words, percent, similarity.orders
            )
        )
        self._nodes = materialize(nodes.select("digest", "node", "size"))

        entries = nodes.selectExpr(
            "*", "posexplode(prefixes[0]) AS (at, token)"
        ).selectExpr(
            "token",
            "node",
            "size",
            f"(size - unique - at) * {100 + percent} div {percent} - size AS reach",
            "node AS root",
            "true AS is_outsider",
        )
        self.entries = _with_pivots(entries)
        later_orders = F.slice("prefixes", 2, similarity.orders).alias("prefixes")
        self._prefixes = nodes.where("size(prefixes[0]) > 0").select(
            "node", later_orders
        )
        involved = self._nodes.join(
            self.entries.select("node").distinct(), "node", "left_semi"
        )
        self._sets = materialize(
            _sets(texts, materialize(involved.drop("size")), words)
        )

    def members(self, roots: DataFrame | None) -> DataFrame:
        """Each row's ``doc_id``, ``size``, ``node`` and ``root``, which is that if unlinked."""
        nodes = self._nodes.withColumn("root", F.col("node"))
        nodes = nodes if roots is None else materialize(_with_roots(nodes, roots))
        return join_lookup(self._docs, nodes, "digest").drop("digest", "n")

    def links(self) -> DataFrame:
        """Every pair of nodes that links, as ``verified`` gives them."""
        return self.verified(
            _generate_candidate_pairs(
                self.entries.withColumn("outsiders", F.col("entries"))
            )
        )

    def roots(self) -> DataFrame:
        """For each linked ``node``, a ``root`` that exactly its component shares.

        Every entry is first compared with just its token's pivot. That is repeated with new pivots
        for as long as it halves the pairs that are still open, and the rest are then all compared.
        """
        entries, before = self.entries, math.inf
        roots = entries.select("node", "root").limit(0)
        while True:
            others = entries.where("node <> other")
            roots = self._merged(roots, others.where(_LENGTH_FILTER_SQL))
            entries = _find_cross_component_entries(_with_roots(others, roots))
            open_pairs = F.sum(
                F.when(F.col("is_outsider"), F.col("entries").cast("double"))
            )
            pairs, size = entries.agg(F.zeroifnull(open_pairs), F.count("*")).first()
            if pairs <= _FEW_PAIRS_PER_ENTRY * size or 2 * pairs > before:
                return (
                    self._merged(roots, _generate_candidate_pairs(entries))
                    if pairs
                    else roots
                )
            entries, before = _with_pivots(entries), pairs

    def verified(self, candidates: DataFrame) -> DataFrame:
        """Of pairs of ``node`` and ``other``, those that link, with ``shared`` and ``either``."""
        ends = F.least("node", "other").alias("node"), F.greatest(
            "node", "other"
        ).alias("other")
        pairs = materialize(candidates.select(*ends).distinct())
        overlaps = F.zip_with(
            "prefixes", "of_other", lambda own, its: F.arrays_overlap(own, its)
        )
        filtered = _with_both(pairs, self._prefixes).where(
            ~F.array_contains(overlaps, False)
        )
        compared = _with_both(materialize(filtered.select("node", "other")), self._sets)
        # A generator keeps the filter below from intersecting the sets again.
        shared = F.explode(
            F.array(F.size(F.array_intersect("shingles", "of_other")).cast("long"))
        )
        either = F.size("shingles") - F.col("shared") + F.size("of_other")
        sized = compared.withColumn("shared", shared).select(
            "node", "other", "shared", either
        )
        sized = sized.toDF("node", "other", "shared", "either")
        return sized.where(f"100 * shared >= {self._percent} * either")

    def _merged(self, roots: DataFrame, candidates: DataFrame) -> DataFrame:
        links = self.verified(candidates).select("node", "other")
        return materialize(connected_components(roots.union(links)))


def _sets(texts: DataFrame, nodes: DataFrame, words: int) -> DataFrame:
    """The ``shingles`` of some nodes. Nearly all other texts are left behind at the scan."""

    def sets(some: pa.Array) -> list[pa.Array]:
        found = build_shingle_sets(some, words)
        return [pa.ListArray.from_arrays(found.offsets, found.values.view(np.int64))]

    likely = filter_by_bitmap(
        texts.select("digest", "text"), nodes, F.xxhash64("digest")
    )
    wanted = (
        likely.dropDuplicates(["digest"]).join(nodes, "digest").select("node", "text")
    )
    return map_column(wanted, "text", sets, "shingles array<long>")


def _with_both(pairs: DataFrame, values: DataFrame) -> DataFrame:
    """Add the one value that each ``node`` has, and as ``of_other`` that of its partner."""
    with_own = join_lookup(pairs, values, "node")
    return join_lookup(
        with_own, values.toDF("other", "of_other"), "other", measured_on=pairs
    )


def _with_roots(rows: DataFrame, roots: DataFrame) -> DataFrame:
    found = join_lookup(rows.drop("root"), roots, "node", "left")
    return found.withColumn("root", F.coalesce("root", "node"))


def _with_pivots(entries: DataFrame) -> DataFrame:
    """The entries that may fit another of their token, beside its pivot as ``other``.

    The smaller of two that fit also fits itself. So only those can be pivots, and an entry that is
    out of reach of them all is dropped. The pivot has the fewest rarer shingles, which makes it the
    most typical member of a family.
    """
    entries = entries.select("token", "node", "size", "reach", "root", "is_outsider")
    slack = F.col("reach") - F.col("size")
    preferred = F.col("is_outsider").cast("long") * 2**61 + slack * 2**28
    merit = F.when(slack >= 0, preferred + F.pmod(F.xxhash64("node"), F.lit(2**28)))
    tokens = entries.groupBy("token").agg(
        F.count("*").alias("entries"),
        F.min(F.when(slack >= 0, F.col("size"))).alias("least_size"),
        F.max(F.when(slack >= 0, F.col("reach"))).alias("greatest_reach"),
        F.max_by("node", merit).alias("other"),
        F.max_by("size", merit).alias("other_size"),
        F.max_by("reach", merit).alias("other_reach"),
    )
    tokens = materialize(tokens.where("entries > 1 AND other IS NOT NULL"))
    kept = join_lookup(entries, tokens, "token").where("reach >= least_size")
    return materialize(
        kept.where("size <= greatest_reach").drop("least_size", "greatest_reach")
    )


def _find_cross_component_entries(entries: DataFrame) -> DataFrame:
    """The entries of tokens that span several components. Outsiders aren't in its largest."""
    entries = entries.select("token", "node", "size", "reach", "root")
    tokens = (
        entries.groupBy("token", "root")
        .count()
        .groupBy("token")
        .agg(
            F.max_by("root", "count").alias("largest"),
            F.sum("count").alias("entries"),
            (F.sum("count") - F.max("count")).alias("outsiders"),
        )
    )
    mixed = join_lookup(entries, materialize(tokens.where("outsiders > 0")), "token")
    return materialize(
        mixed.withColumn("is_outsider", F.expr("root <> largest")).drop("largest")
    )


def _generate_candidate_pairs(entries: DataFrame) -> DataFrame:
    """Each outsider with the entries of its token that fit it and lie in another component."""

    def tiled(rows: DataFrame, own: str, across: str) -> DataFrame:
        def count(size: str) -> Column:
            return F.ceil(F.col(size) / _TILE_ENTRIES)

        dealt = rows.withColumn(f"{own}_tile", F.pmod(F.xxhash64("node"), count(own)))
        every_tile = F.explode(F.sequence(F.lit(0), count(across) - 1))
        return dealt.withColumn(f"{across}_tile", every_tile).repartition(tasks, *tile)

    tile = ["token", "outsiders_tile", "entries_tile"]
    tasks = get_shuffle_partitions(entries)
    partners = tiled(entries, "entries", "outsiders").selectExpr(
        *tile,
        "node AS other",
        *(
            f"{name} AS other_{name}"
            for name in ("size", "reach", "root", "is_outsider")
        ),
    )
    outsiders = tiled(entries.where("is_outsider"), "outsiders", "entries")
    pairs = outsiders.select(*tile, "node", "size", "reach", "root").join(
        partners, tile
    )
    return pairs.where(
        f"root <> other_root AND (node < other OR NOT other_is_outsider) AND {_LENGTH_FILTER_SQL}"
    )
