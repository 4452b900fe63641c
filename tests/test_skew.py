"""Tests that skew handling splits hot keys without changing results."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from geneweft.operators.joins import salted_join, join_lookup
from geneweft.operators.partitioning import group_round_robin
from geneweft.operators.ranking import top_k_per_group, with_positions
from geneweft.queries import all_queries
from tests.comparison import collect_sorted_rows

# Makes a few megabytes behave like a table that is too large to broadcast.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "64",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
}


def get_query_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def make_skewed_df(spark, n_rows):
    return spark.range(0, n_rows, 1, 8).selectExpr(
        "if(id % 3 = 0, 'hot', string(id % 1000)) AS key", "md5(string(id)) AS value"
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_skew_join_applies_between_two_aggregations(spark, settings, capsys, how):
    df = make_skewed_df(spark, 60_000)
    with settings(LARGE_DATA_CONF):
        joined_df = join_lookup(df, df.groupBy("key").count(), "key", how)
        result_df = joined_df.groupBy("key").agg(
            F.max("count"), F.count("value"), F.max("value")
        )
        assert all(row[1] == row[2] for row in result_df.collect())
    assert "skew=true" in get_query_plan(result_df, capsys)


def test_join_lookup_rejects_mismatched_key_types(spark):
    with pytest.raises(TypeError):
        join_lookup(spark.range(1), spark.sql("SELECT 0 AS id"), "id")


def test_salted_join_matches_unsalted_join(spark):
    left_df = spark.createDataFrame(
        [("hub", 1), ("hub", 1), ("x", 2), (None, 3)], "key string, r int"
    )
    right_df = spark.createDataFrame(
        [("hub", n // 2) for n in range(50)] + [("x", 0), (None, 0), ("y", 0)],
        "key string, p int",
    )
    joined_df = salted_join(left_df, right_df, "key", partners_per_slice=4)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        left_df.join(right_df, "key")
    )


def test_group_positions_are_consecutive_across_range_partitions(spark):
    df = make_skewed_df(spark, 3000).selectExpr("key", "left(value, 2) AS value")
    ranked_df = with_positions(df, "key", [F.desc("value")]).select(
        "key", "position", "value"
    )
    key_counts, expected = Counter(), []
    for key, value in sorted(df.collect(), reverse=True):
        expected.append((key, key_counts[key], value))
        key_counts[key] += 1
    assert collect_sorted_rows(ranked_df) == sorted(expected)


def test_top_k_applies_partial_limit_before_shuffle(spark, capsys):
    plan = get_query_plan(
        top_k_per_group(make_skewed_df(spark, 10), "key", ["value"], 3), capsys
    )
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_cogroup_does_not_reshuffle_round_robin_groups(spark, capsys):
    left, right = (
        group_round_robin(spark.range(n).selectExpr("id % 4 AS part"), "part", 4)
        for n in (8, 9)
    )
    plan = get_query_plan(
        left.cogroup(right).applyInArrow(lambda a, b: a, "part long, task int"), capsys
    )
    assert "shufflepartitionidpassthrough" in plan and "hashpartitioning" not in plan


@pytest.mark.parametrize(
    ("name", "pushed", "unread"),
    [
        ("direct_associations", "EqualTo(is_direct,true)", "datasources"),
        ("report_drug_reactions", "In(primarysource.qualification", "receivedate"),
        ("target_disease_source_matrix", "IsNotNull(target.id)", "target_class"),
    ],
)
def test_scans_use_predicate_pushdown_and_column_pruning(
    spark, tiny_release, capsys, name, pushed, unread
):
    plan = get_query_plan(all_queries()[name](spark, tiny_release), capsys)
    assert pushed in plan and unread not in plan
