"""Batch question answering, using the query rules defined in ``reads``.

Executors parse each question into a row describing its query, and the distinct queries are joined
to Gold. The number of Gold scans is therefore independent of the number of questions.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Mapping
from datetime import date
from decimal import Decimal
from functools import partial, reduce
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, DecimalType

from cardsift.functions.categories import literal_array, ascii_lower
from cardsift.operators import reads
from cardsift.operators.gold import GoldObjects
from cardsift.operators.ordering import Order, top_per_group
from cardsift.operators.questions import FILTER_NAMES, screened_read
from cardsift.operators.reads import AMOUNT, DATE, QUEUE, GoldQuery, QueryRefusedError
from cardsift.operators.reports import MAX_REPORT_ROWS, review_place, wall_clock_micros
from cardsift.rules import CATEGORIES
from cardsift.schemas import ANSWERS, BOOLEAN, INT, STRING, schema, select_fields
from cardsift.skew import can_skip_skew_check, join_lookup
from cardsift.sources.scratch import materialize
from cardsift.sources.tables import empty
from cardsift.statuses import OK
from cardsift.workers import RecordBatches, map_batches

# Columns that support range filters. Dates are compared as epoch days and indicators as 0 or 1.
_RANGE_COLUMNS = (
    DATE,
    AMOUNT,
    "review_score",
    *(f"{name}_indicator" for name in reads.INDICATORS),
)
_DECIMAL_TYPE = DecimalType(32, 6)
# Offset that converts an exclusive bound to an inclusive one.
_DECIMAL_EPSILON = Decimal("0.000001")
_CATEGORY_FILTER_SCHEMA = schema(
    ("category", STRING), ("wanted", BOOLEAN), ("names", ArrayType(STRING))
)
_PARSED_QUESTION_SCHEMA = schema(
    select_fields(ANSWERS, ["question_id", "outcome", "reply", "executed_read"]),
    ("gold_object search_text order_by", STRING),
    ("is_falling", BOOLEAN),
    ("row_limit", INT),
    ("group_by figures", ArrayType(STRING)),
    ("choices", ArrayType(_CATEGORY_FILTER_SCHEMA)),
    (
        [f"{bound}_{name}" for name in _RANGE_COLUMNS for bound in ("from", "to")],
        _DECIMAL_TYPE,
    ),
)
_ANSWER_ROW_COLUMNS = ["executed_read", "row_position", "row_json"]


def answer_questions(gold: GoldObjects, questions: DataFrame) -> DataFrame:
    """Return each question's outcome, reply and query, with one row per result row.

    A refused question or an empty result produces one row with a null ``row_position``. Only the
    Gold objects needed by accepted questions are accessed.
    """
    parsed = materialize(parse_questions(questions))
    accepted = parsed.where(F.col("outcome") == OK).drop(
        "question_id", "outcome", "reply"
    )
    queries = materialize(accepted.dropDuplicates(["executed_read"]))
    list_queries = queries.where("size(figures) = 0")
    agg_queries = queries.where("size(figures) > 0")

    results = empty(questions.sparkSession, select_fields(ANSWERS, _ANSWER_ROW_COLUMNS))
    if not list_queries.isEmpty():
        results = results.union(_answer_list_queries(gold.review_queue, list_queries))
    if names := agg_queries.select("gold_object").distinct().collect():
        results = results.union(
            _answer_aggregate_queries(
                {name: getattr(gold, name) for (name,) in names}, agg_queries
            )
        )
    return join_lookup(parsed, materialize(results), "executed_read", "left").select(
        ANSWERS.names
    )


def parse_questions(questions: DataFrame) -> DataFrame:
    """Parse each question into an ``outcome`` and either a refusal ``reply`` or query fields."""
    arrow_schema = to_arrow_schema(_PARSED_QUESTION_SCHEMA)

    def parse_batches(batches: RecordBatches) -> RecordBatches:
        for batch in batches:
            parsed_rows = [_parse_question_row(**row) for row in batch.to_pylist()]
            yield pa.RecordBatch.from_pylist(parsed_rows, arrow_schema)

    input_df = questions.select("question_id", "question", *FILTER_NAMES)
    return map_batches(input_df, parse_batches, _PARSED_QUESTION_SCHEMA)


def _parse_question_row(
    question_id: int, question: str | None, **filters: object
) -> dict:
    try:
        query = reads.validate_query(screened_read(question, filters))
    except QueryRefusedError as exc:
        return {"question_id": question_id, "outcome": exc.outcome, "reply": str(exc)}
    order = next(iter(query.order_by), "")
    return _build_filter_fields(query) | {
        "question_id": question_id,
        "outcome": OK,
        "executed_read": str(query),
        "gold_object": query.object_name,
        "order_by": order.removeprefix("-"),
        "is_falling": order.startswith("-"),
        "row_limit": query.row_limit,
        "group_by": query.group_by,
        "figures": query.figures,
    }


def _build_filter_fields(read: GoldQuery) -> dict:
    """Extract category filters (``choices``), ``search_text`` and each column's tightest bounds."""
    fields: dict = {"choices": []}
    for name, op, value in read.where:
        if name in CATEGORIES:
            fields["choices"].append(
                {"category": name, "wanted": op == "in", "names": value}
            )
        elif op == "contains":
            fields["search_text"] = value
        else:
            number = Decimal((value - date(1970, 1, 1)).days if name == DATE else value)
            low = number + _DECIMAL_EPSILON * (op == ">")
            high = number - _DECIMAL_EPSILON * (op == "<")
            if "<" not in op:
                fields[f"from_{name}"] = max(fields.get(f"from_{name}", low), low)
            if ">" not in op:
                fields[f"to_{name}"] = min(fields.get(f"to_{name}", high), high)
    return fields


def _answer_list_queries(queue: DataFrame, wanted: DataFrame) -> DataFrame:
    time = wall_clock_micros("transaction_time")
    sort_columns = {"transaction_time": time} | {
        name: F.col(name) for name in (AMOUNT, "review_score")
    }
    keyed = queue.select(
        "*", *_match_columns(QUEUE, queue), review_place().alias("review_place")
    )
    sort_key = F.struct(
        _requested_sort_key(sort_columns).alias("named"), "review_place"
    )
    matches = _prune_top_k_candidates(keyed, wanted, sort_key)
    row_json = reads.row_as_json(queue.columns)
    return _top_rows_per_query(
        matches, sort_columns, reads.default_sort_order(queue), row_json
    )


def _prune_top_k_candidates(
    rows: DataFrame, wanted: DataFrame, place: Column
) -> DataFrame:
    """Run ``_join_matching_rows`` and prune most matches outside each query's top k by ``place``.

    If a sample has k matches for a query, no row that sorts after the k-th can be in the overall
    top k. Every row is checked against that bound, so the sample only affects performance. For
    the top k of n rows, about sqrt(k * n) matches per query remain to be sorted.
    """
    fraction = (
        1
        if can_skip_skew_check(rows)
        else math.sqrt(MAX_REPORT_ROWS / max(rows.count(), 1))
    )
    if fraction >= 0.5:
        return _join_matching_rows(rows, wanted)
    sampled = _join_matching_rows(rows.sample(fraction, seed=0), wanted)
    sampled = sampled.select("executed_read", "row_limit", place.alias("bound"))
    top_rows = top_per_group(
        sampled, ["executed_read"], ["bound"], MAX_REPORT_ROWS, "row_position"
    )
    bounds = top_rows.where("row_position = greatest(row_limit, 1)").select(
        "executed_read", "bound"
    )
    bounded = materialize(wanted.join(bounds, "executed_read", "left"))
    return _join_matching_rows(rows, bounded).where(
        F.isnull("bound") | (place <= F.col("bound"))
    )


def _answer_aggregate_queries(
    objects: Mapping[str, DataFrame], wanted: DataFrame
) -> DataFrame:
    """Compute all metrics for every group, then select the ones each query requested."""

    def select_metric_inputs(name: str, rows: DataFrame) -> DataFrame:
        inputs = (
            F.expr(expr).alias(metric)
            for metric, expr in reads.OBJECT_SPECS[name].parts.items()
        )
        categories = [category for category in CATEGORIES if category in rows.columns]
        return rows.select(
            *_match_columns(name, rows),
            _date_column(name).alias(DATE),
            *categories,
            *inputs,
        )

    union_by_name = partial(DataFrame.unionByName, allowMissingColumns=True)
    combined = reduce(
        union_by_name, (select_metric_inputs(*item) for item in objects.items())
    )
    metrics = {
        metric: metric for name in objects for metric in reads.OBJECT_SPECS[name].parts
    }
    dimensions = [name for name in (DATE, *CATEGORIES) if name in combined.columns]
    group_keys = (
        F.when(F.array_contains("group_by", n), F.col(n)).alias(n) for n in dimensions
    )
    # Placeholders ensure that an ungrouped aggregate returns one row even if nothing matches.
    placeholders = wanted.where("size(group_by) = 0").select("executed_read")
    totals = (
        union_by_name(_join_matching_rows(combined, wanted), placeholders)
        .groupBy("executed_read", *group_keys)
        .agg(*(reads.aggregate_metric(name, metrics).alias(name) for name in metrics))
    )

    def to_json_field(name: str) -> Column:
        return F.regexp_extract(reads.row_as_json([name]), r"(?s)\{(.*)\}", 1)

    json_fields = _select_values_by_name(
        F.concat("group_by", "figures"), [*dimensions, *metrics], to_json_field
    )
    row_json = F.concat(F.lit("{"), F.array_join(json_fields, ","), F.lit("}"))
    tiebreaker = _select_values_by_name(
        F.col("group_by"), dimensions, lambda name: F.col(name).cast("string")
    )
    sort_columns = {DATE: F.unix_date(DATE)} | {name: F.col(name) for name in metrics}
    return _top_rows_per_query(
        totals.join(wanted, "executed_read"), sort_columns, [tiebreaker], row_json
    )


def _select_values_by_name(
    names: Column, known_names: Iterable[str], value_fn: Callable[[str], Column]
) -> Column:
    """Map an array of names to their values, preserving order."""
    values = F.create_map(
        *chain.from_iterable((F.lit(name), value_fn(name)) for name in known_names)
    )
    return F.transform(names, lambda name: values[name])


def _date_column(object_name: str) -> Column:
    if object_name == QUEUE:
        return F.to_date("transaction_time")
    return (
        F.col(DATE)
        if DATE in reads.OBJECT_SPECS[object_name].dimensions
        else F.lit(None).cast("date")
    )


def _match_columns(object_name: str, rows: DataFrame) -> list[Column]:
    """Build the ``cell`` join key and the columns that query filters are evaluated against.

    A missing category becomes an empty string in the key; a missing range column becomes null.
    """

    def col_or_default(name: str, default: object) -> Column:
        return F.col(name) if name in rows.columns else F.lit(default)

    range_values = {name: col_or_default(name, None) for name in _RANGE_COLUMNS} | {
        DATE: F.unix_date(_date_column(object_name))
    }
    return [
        F.concat_ws(
            "|", F.lit(object_name), *(col_or_default(name, "") for name in CATEGORIES)
        ).alias("cell"),
        col_or_default("review_transaction_id", "").alias("searched"),
        *(
            value.cast(_DECIMAL_TYPE).alias(f"its_{name}")
            for name, value in range_values.items()
        ),
    ]


def _join_matching_rows(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """Join each keyed row to every query in ``wanted`` whose filters it satisfies.

    Each query is exploded into its allowed ``cell`` keys (at most 120), making this an equi-join.
    """
    exploded = wanted.withColumn("cell", F.col("gold_object"))
    for category in CATEGORIES:
        exploded = exploded.withColumn("value", F.explode(_allowed_values(category)))
        exploded = exploded.withColumn("cell", F.concat_ws("|", "cell", "value"))
    search_term = ascii_lower(F.trim(F.coalesce("search_text", F.lit(""))))
    exploded = exploded.withColumn("search_text", search_term).drop("choices", "value")
    range_filters = (
        f"(its_{n} < from_{n} OR its_{n} > to_{n}) IS NOT TRUE" for n in _RANGE_COLUMNS
    )
    joined = join_lookup(
        rows, exploded, "cell", fan_out=math.prod(map(len, CATEGORIES.values()))
    )
    return joined.where(
        " AND ".join([*range_filters, "contains(searched, search_text)"])
    )


def _allowed_values(category: str) -> Column:
    def matches_filter(value: Column, condition: Column) -> Column:
        is_listed = F.exists(
            condition["names"], lambda n: reads.category_key(n) == ascii_lower(value)
        )
        return (condition["category"] != category) | (is_listed == condition["wanted"])

    allowed = F.filter(
        literal_array(CATEGORIES[category]),
        lambda value: F.forall(
            "choices", lambda condition: matches_filter(value, condition)
        ),
    )
    objects_with_category = [
        name for name, spec in reads.OBJECT_SPECS.items() if category in spec.dimensions
    ]
    return F.when(F.col("gold_object").isin(objects_with_category), allowed).otherwise(
        literal_array([""])
    )


def _requested_sort_key(sort_columns: Mapping[str, Column]) -> Column:
    """Return an ascending numeric sort key for the query's ordering, or null if it has none."""
    candidates = (
        F.when(F.col("order_by") == n, value.cast(_DECIMAL_TYPE))
        for n, value in sort_columns.items()
    )
    value = F.coalesce(*candidates)
    return F.when(F.col("is_falling"), -value).otherwise(value)


def _top_rows_per_query(
    rows: DataFrame,
    sort_columns: Mapping[str, Column],
    tiebreakers: Order,
    row_json: Column,
) -> DataFrame:
    """Rank each query's rows in the requested order and apply its row limit."""
    order = [_requested_sort_key(sort_columns), *tiebreakers]
    top_rows = top_per_group(
        rows, ["executed_read"], order, MAX_REPORT_ROWS, "row_position"
    )
    return (
        top_rows.where("row_position <= row_limit")
        .withColumn("row_json", row_json)
        .select(_ANSWER_ROW_COLUMNS)
    )
