"""Tests for query plan shape, partition balance and correctness on large, skewed data."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from cardsift.operators import graphs, ordering, quality
from cardsift.operators.batch_scope import SlicedBatchScope
from cardsift.queries import dashboard, intake, reports, silver
from cardsift.skew import MAX_GROUP_ROWS_CONF, join_lookup, split_hot_keys
from cardsift.sources.scratch import materialize
from tests.building import make_df, make_transaction, values
from tests.comparing import assert_same_rows


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_n_queries_apply_limit_before_shuffle(spark, sample_folder):
    assert "TakeOrderedAndProject" in get_physical_plan(
        reports.top_review_queue(spark, sample_folder)
    )
    assert re.search(
        "WindowGroupLimit.*Partial",
        get_physical_plan(dashboard.top_filtered_queue(spark, sample_folder)),
    )


def test_bronze_validation_reads_only_load_key_columns(spark, sample_folder):
    read_schemas = re.findall(
        r"ReadSchema: (\S+)",
        get_physical_plan(intake.bronze_validation(spark, sample_folder)),
    )
    assert read_schemas[0] == "struct<source_s3_uri:string,batch_id:string>"


def test_split_hot_keys_isolates_key_with_one_third_of_rows(spark):
    df = spark.range(300_000).selectExpr(
        "CASE id % 3 WHEN 0 THEN -1 ELSE nullif(id % 500, 1) END AS key"
    )
    regular_df, hot_df = split_hot_keys(df, "key")
    assert (regular_df.count(), hot_df.count()) == (200_000, 100_000)


def test_all_rows_are_treated_as_hot_when_hot_key_limit_is_exceeded(spark, configure):
    configure(MAX_GROUP_ROWS_CONF, 1)
    regular_df, hot_df = split_hot_keys(
        spark.range(5_001).selectExpr("id div 2 AS key"), "key"
    )
    assert regular_df is None and hot_df.count() == 5_001


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join_and_balances_partitions(spark, configure, how):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.enabled", "false")
    configure(MAX_GROUP_ROWS_CONF, 1_000)
    skewed_df = spark.range(30_000, numPartitions=64).selectExpr(
        "if(id % 3 < 2, id % 3, nullif(id % 1000, 5)) AS key"
    )
    lookup_df = spark.range(0, 1_000, 2).selectExpr("id AS key", "-id AS value")
    joined_df = join_lookup(skewed_df, lookup_df, "key", how)
    assert_same_rows(joined_df, skewed_df.join(lookup_df, "key", how))
    partition_sizes = values(joined_df.groupBy(F.spark_partition_id()).count(), "count")
    assert max(partition_sizes) < sum(partition_sizes) / 4


def test_rows_in_same_batch_and_second_are_spread_across_partitions(spark):
    skewed_df = make_df(spark, [make_transaction(7, 1, v28=n) for n in range(4_000)])
    valid_df = materialize(quality.standardize_valid(skewed_df))
    lagged_df = SlicedBatchScope(valid_df).previous(valid_df, "previous")
    partition_counts_df = lagged_df.groupBy(F.spark_partition_id()).agg(
        F.count("previous").alias("rows")
    )
    partition_sizes = values(partition_counts_df, "rows")
    assert sum(partition_sizes) == 3_999 and max(partition_sizes) < 1_200


def test_distributed_numbering_and_ranking_match_window_functions(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = spark.range(6_000).selectExpr(
        "id", "least(id % 9, 2) AS key", "pmod(hash(id), 50) AS value"
    )
    order_by = [F.desc("value"), "id"]
    key_window = Window.partitionBy("key")

    numbered_df = df.select(
        F.row_number().over(Window.orderBy(order_by)).cast("long").alias("n"), "*"
    )
    assert_same_rows(ordering.number_rows(df, order_by, "n"), numbered_df)
    top_n_df = df.withColumn(
        "n", F.row_number().over(key_window.orderBy(order_by))
    ).where("n <= 1500")
    assert_same_rows(
        ordering.top_per_group(df, ["key"], order_by, 1_500, "n"), top_n_df
    )
    ranks_df = df.select(
        "key", "value", F.rank().over(key_window.orderBy("value")) - 1
    ).distinct()
    smaller_counts_df = ordering.count_smaller_values(
        df, ["key"], "value", band=F.expr("value div 7")
    )
    assert values(smaller_counts_df, "key", "value", "smaller_count") == sorted(
        ranks_df.collect()
    )


def test_connected_components_on_large_path_and_star_graphs(spark):
    shuffled_nodes = random.Random(5).sample(range(1_000, 2_000), 1_000)
    edges = [
        *zip(range(999), range(1, 1_000)),
        *zip(shuffled_nodes, shuffled_nodes[1:]),
    ]
    edges += [(2_000, leaf) for leaf in range(2_000, 3_000)]
    components_df = graphs.connected_components(
        spark.createDataFrame(edges, "a long, b long")
    )
    component_stats_df = (
        components_df.groupBy("root")
        .agg(F.min("node"), F.max("node"), F.count("*"))
        .drop("root")
    )
    assert sorted(component_stats_df.collect()) == [
        (start, start + 999, 1_000) for start in (0, 1_000, 2_000)
    ]
