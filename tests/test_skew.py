"""Tests that hot keys are detected and spread across partitions without changing results."""

from datetime import date

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from placeledger.operators import facts, feed, scd2, views
from placeledger.operators.groups import KeyGroups, apply_per_key
from placeledger.operators.skew import HOT_KEY_ROWS_SETTING, HotKeys, skew_join
from tests.support import assert_same_rows, make_df

N_ROWS = 18_000
N_PARTITIONS = 16


@pytest.fixture(scope="module")
def lopsided(spark) -> DataFrame:
    """Build skewed data usable as history, feed or registrations; one id has 1/3 of the rows."""
    session = spark.newSession()
    session.conf.set(HOT_KEY_ROWS_SETTING, "500")
    session.conf.set("spark.sql.shuffle.partitions", N_PARTITIONS)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session.range(N_ROWS, numPartitions=N_PARTITIONS).selectExpr(
        "if(id % 3 = 0, 'town', string(id)) AS osm_id",
        "'region' AS par_osm_id",
        "string(id) AS name",
        "8 AS level",
        "date'2020-01-01' AS valid_from",
        "date'9999-12-31' AS valid_to",
        "id AS change_id",
        "id AS editor_id",
        "'upsert' AS op",
        "timestamp_millis(id) AS changed_at",
        "id AS registration_id",
        "date'2021-01-01' AS event_date",
    )


def max_partition_fraction(rows: DataFrame) -> float:
    """Return the fraction of rows in the largest partition when every column is computed."""
    sizes = (
        rows.withColumn("task", spark_partition_id()).toArrow()["task"].value_counts()
    )
    counts = sizes.field("counts").to_pylist()
    return max(counts) / sum(counts)


def merged_with_itself(rows: DataFrame) -> DataFrame:
    history = rows.select(*rows.columns[:6])
    return scd2.merge_with_outcomes(
        history, rows.select(*rows.columns[:4]), date(2024, 6, 15)
    )


def joined_to_names(rows: DataFrame) -> DataFrame:
    return skew_join(
        rows, rows.groupBy("osm_id").agg(F.max("name").alias("last_name")), ["osm_id"]
    )


def attached_to_itself(rows: DataFrame) -> DataFrame:
    return facts.attach_versions(rows, rows)


def test_detects_only_the_hot_key(lopsided):
    hot_keys = HotKeys.find(lopsided, ["osm_id"])
    assert_same_rows(
        lopsided.where(hot_keys.is_hot).select("osm_id").distinct(), [("town",)]
    )
    assert not HotKeys.find(lopsided, ["name"])
    assert max_partition_fraction(lopsided.repartition("osm_id")) > 1 / 3


def test_default_hot_key_threshold_depends_on_partition_size(spark):
    session = spark.newSession()
    df = session.range(1_500_000).selectExpr("if(id % 100 = 0, 0, id) AS key")
    assert not HotKeys.find(df, ["key"])
    session.conf.set("spark.sql.shuffle.partitions", "100")
    assert len(HotKeys.find(df, ["key"]).ways) == 1


@pytest.mark.parametrize(
    "operator",
    [
        merged_with_itself,
        joined_to_names,
        attached_to_itself,
        views.dimension,
        feed.timed_versions,
        feed.burst_shares,
    ],
)
def test_hot_key_is_spread_across_partitions(lopsided, operator):
    assert max_partition_fraction(operator(lopsided)) < 2.5 / N_PARTITIONS


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_regular_join(strained_spark, how):
    keys = [1] * 20 + [2] * 9 + [None] * 9 + [3, 4]
    skewed_df = make_df(
        strained_spark, [(key, n % 5) for n, key in enumerate(keys)], "key int, n int"
    )
    lookup_df = make_df(
        strained_spark, [(1, "a"), (1, "b"), (3, "c"), (None, "d")], "key int, v string"
    )
    assert_same_rows(
        skew_join(skewed_df, lookup_df, ["key"], how),
        skewed_df.join(lookup_df, "key", how),
    )


def test_skew_join_rejects_full_outer_join(spark):
    with pytest.raises(ValueError, match="full"):
        skew_join(spark.range(1), spark.range(1), ["id"], "full")


def test_totals_and_neighbours_match_with_and_without_skew_handling(strained_spark):
    keys = ["many"] * 40 + [None] * 25 + ["few"] * 2
    values = [
        (key, None if n in (7, 50) else n * 37 % 101) for n, key in enumerate(keys)
    ]
    df = make_df(strained_spark, values, "key string, value int")

    def add_neighbours_and_totals(subset_df: DataFrame, groups: KeyGroups) -> DataFrame:
        ranked_df = groups.with_neighbours(subset_df, ["value"]).withColumnRenamed(
            "position", "among_all"
        )
        filtered_df = groups.with_neighbours(
            ranked_df.where("NOT value BETWEEN 20 AND 80"), ["value"]
        )
        return groups.with_totals(filtered_df, total=F.sum("value"))

    hot_keys = HotKeys.find(df, ["key"])
    assert len(hot_keys.ways) == 2
    skew_aware_df, baseline_df = (
        apply_per_key(df, key_set, add_neighbours_and_totals)
        for key_set in (hot_keys, HotKeys(("key",), {}))
    )
    assert_same_rows(
        map(tuple, skew_aware_df.collect()), map(tuple, baseline_df.collect())
    )
