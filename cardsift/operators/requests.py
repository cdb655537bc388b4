"""Batch processing of structured report requests, using the rules defined in ``reads``."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsift.functions.categories import literal_array, ascii_lower
from cardsift.functions.measures import coalesce_zero
from cardsift.operators.gold import GoldObjects
from cardsift.operators.ordering import top_per_group, top_rows
from cardsift.operators.reads import (
    DEFAULT_QUEUE_ROWS,
    QUEUE,
    REFUSED_LIMIT,
    REFUSED_OBJECT,
    category_key,
    default_sort_order,
    row_as_json,
)
from cardsift.operators.reports import MAX_REPORT_ROWS
from cardsift.rules import CATEGORIES
from cardsift.statuses import OK

# The Gold objects referenced by accepted requests, keyed by name.
GoldObjectsByName = Mapping[str, DataFrame]

_JOIN_KEYS = ["gold_object", *CATEGORIES]


def validate_requests(requests: DataFrame) -> DataFrame:
    """Add each request's ``outcome``, and normalize its object name, filters and row limit."""
    name = ascii_lower(F.trim("gold_object"))
    default_limit = F.when(name == QUEUE, DEFAULT_QUEUE_ROWS).otherwise(MAX_REPORT_ROWS)
    limit = F.coalesce("row_limit", default_limit)
    limit_outcome = F.when(limit.between(0, MAX_REPORT_ROWS), OK).otherwise(
        REFUSED_LIMIT
    )
    outcome = F.when(name.isin(*GoldObjects._fields), limit_outcome).otherwise(
        REFUSED_OBJECT
    )
    filters = {column: category_key(F.col(column)) for column in CATEGORIES}
    return requests.withColumns(
        {"gold_object": name, "row_limit": limit, "outcome": outcome} | filters
    )


def _expand_request_keys(objects: GoldObjectsByName, validated: DataFrame) -> DataFrame:
    """Explode each accepted request into one row per join key (object and category values).

    A blank filter expands to all values, so requests can be matched with an equi-join. A category
    that the object lacks is blank on both sides of the join.
    """
    expanded = validated.where(F.col("outcome") == OK)
    for column, values in CATEGORIES.items():
        objects_with_column = [
            name for name, df in objects.items() if column in df.columns
        ]
        filter_values = (
            F.when(~F.col("gold_object").isin(objects_with_column), literal_array([""]))
            .when(F.col(column) == "", literal_array(value.lower() for value in values))
            .otherwise(F.array(column))
        )
        expanded = expanded.withColumn(column, F.explode(filter_values))
    return expanded


def _join_to_requests(
    objects: GoldObjectsByName,
    validated: DataFrame,
    transform: Callable[[DataFrame, list[str]], DataFrame],
) -> DataFrame:
    """Apply ``transform(df, categories)`` to each object, and join the results to the requests."""

    def build_keyed_rows(name: str, df: DataFrame) -> DataFrame:
        categories = [column for column in CATEGORIES if column in df.columns]
        keys = {
            column: ascii_lower(column) if column in categories else F.lit("")
            for column in CATEGORIES
        }
        return transform(df, categories).withColumns(
            {"gold_object": F.lit(name)} | keys
        )

    sources = objects or {"": validated.sparkSession.range(0)}
    unioned = reduce(
        DataFrame.unionByName, (build_keyed_rows(*item) for item in sources.items())
    )
    return unioned.join(_expand_request_keys(objects, validated), _JOIN_KEYS)


def build_responses(objects: GoldObjectsByName, validated: DataFrame) -> DataFrame:
    """Return the top matching rows for each accepted request as JSON, up to its row limit."""

    def rank_candidates(df: DataFrame, categories: list[str]) -> DataFrame:
        # A request can only return the top rows per join key, so drop the rest before the join.
        order = default_sort_order(df)
        max_rows = MAX_REPORT_ROWS * math.prod(
            len(CATEGORIES[column]) for column in categories
        )
        candidates = top_per_group(
            df, categories, order, MAX_REPORT_ROWS, "place_in_cell"
        )
        ranked = top_rows(candidates, order, max_rows, "place")
        return ranked.select(*categories, "place", row_as_json(df.columns))

    matches = _join_to_requests(objects, validated, rank_candidates)
    return (
        top_per_group(
            matches, ["request_id"], ["place"], MAX_REPORT_ROWS, "row_position"
        )
        .where("row_position <= row_limit")
        .select("request_id", "gold_object", "row_position", "row_json")
    )


def request_outcomes(
    objects: GoldObjectsByName, validated: DataFrame, responses: DataFrame
) -> DataFrame:
    """Return each request's outcome, plus the executed read and row counts if it was accepted."""
    key_counts = _join_to_requests(
        objects, validated, lambda df, categories: df.groupBy(categories).count()
    )
    match_counts = key_counts.groupBy("request_id").agg(F.sum("count").alias("matched"))
    filters = [
        F.nullif(F.col(column), F.lit("")).alias(column) for column in CATEGORIES
    ]
    executed_read = F.to_json(F.struct("gold_object", *filters, "row_limit"))
    is_accepted = F.col("outcome") == OK
    return (
        validated.join(match_counts, "request_id", "left")
        .join(
            responses.groupBy("request_id").agg(F.count("*").alias("sent")),
            "request_id",
            "left",
        )
        .select(
            "request_id",
            "outcome",
            F.when(is_accepted, coalesce_zero("matched")).alias("matching_rows"),
            F.when(is_accepted, coalesce_zero("sent")).alias("returned_rows"),
            F.when(is_accepted, executed_read).alias("executed_read"),
        )
    )
