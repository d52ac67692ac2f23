"""Tests for source mixing with weighted fair queueing."""

import random
from collections import Counter, defaultdict
from itertools import accumulate

import pytest
from pyspark.sql.functions import col

from placeledger.llm.mixing import assign_cyclic_weights, mix_sources
from placeledger.llm.queries import source_mix
from placeledger.llm.running_totals import with_running_total
from placeledger.llm.texts import word_count
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    evaluate,
    make_df,
    read_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_records

DOC_SIZE_SCHEMA = "doc_id bigint, source string, tokens bigint"
WEIGHT_SCHEMA = "source string, weight double"


def compute_expected_targets(
    sizes: dict, weights: dict, budget: float, max_epochs: int
) -> dict:
    """Compute per-source targets, redistributing excess budget until none exceeds its cap."""
    capped = {}
    while True:
        uncapped = {source: weights[source] for source in sizes if source not in capped}
        remaining = budget - sum(capped.values())
        shares = {
            source: remaining * weight / sum(uncapped.values())
            for source, weight in uncapped.items()
        }
        newly_capped = {
            s: max_epochs * sizes[s]
            for s in shares
            if shares[s] > max_epochs * sizes[s]
        }
        if not newly_capped:
            return shares | capped
        capped |= newly_capped


def test_mix_is_proportional_at_every_prefix_and_meets_budget(any_spark):
    rng = random.Random(8)
    weights = {"huge": 1.0, "small": 6.0, "middle": 3.0, None: 2.0}
    sources = rng.choices(list(weights), [60, 4, 16, 20], k=1500)
    rows = [(n, source, rng.randint(0, 30)) for n, source in enumerate(sources)]
    docs = make_df(any_spark, rows, DOC_SIZE_SCHEMA)
    weights_df = make_df(any_spark, weights.items(), WEIGHT_SCHEMA)
    mix = mix_sources(docs, weights_df, col("tokens"), budget_share=1.2, max_epochs=3)

    sizes = {source: sum(n for _, s, n in rows if s == source) for source in weights}
    budget = 1.2 * sum(sizes.values())
    targets = compute_expected_targets(sizes, weights, budget, 3)
    usage = collect_records(mix.usage())
    assert {row["row"]["source"]: row["target"] for row in usage} == pytest.approx(
        targets
    )

    selected = collect_records(
        mix.documents().orderBy("position", "finish_time", "row.tokens")
    )
    selected.sort(key=lambda entry: (entry["position"], entry["row"]["tokens"]))
    tokens_by_source, position = Counter(), 0
    for entry in selected:
        source, tokens = entry["row"]["source"], entry["row"]["tokens"]
        assert entry["position"] == position
        tokens_by_source[source] += tokens
        position += tokens
        assert entry["finish_time"] == pytest.approx(
            tokens_by_source[source] / targets[source]
        )
        assert all(
            abs(tokens_by_source[s] - entry["finish_time"] * targets[s]) <= 30
            for s in targets
        )
    assert position == pytest.approx(budget, abs=15)
    doc_counts = Counter(entry["row"]["doc_id"] for entry in selected)
    assert all(
        row["taken"] == row["size"] * doc_counts[row["row"]["doc_id"]] for row in usage
    )
    assert max(doc_counts.values()) == 3 and len(usage) == len(rows)
    assert_same_rows(mix.rows(), [tuple(entry["row"].values()) for entry in selected])


def test_order_depends_on_seed_not_partitioning(spark):
    docs = make_df(spark, [(n, "ab"[n % 2], 5) for n in range(60)], DOC_SIZE_SCHEMA)
    weights_df = make_df(spark, [("a", 1.0), ("b", 1.0)], WEIGHT_SCHEMA)

    def get_doc_order(df, seed: int) -> list[int]:
        mix = mix_sources(df, weights_df, col("tokens"), budget_share=0.5, seed=seed)
        return [row.row.doc_id for row in mix.documents().orderBy("position").collect()]

    baseline = get_doc_order(docs, 1)
    assert baseline == get_doc_order(docs.repartition(7), 1) != get_doc_order(docs, 2)
    assert [doc_id % 2 for doc_id in baseline] == [0, 1] * 15


def test_handles_edge_case_rows_and_sources(spark):
    rows = [(1, "a", 4), (1, "a", 4), (None, "a", 2), (2, "a", None), (3, "a", -5)]
    rows += [(4, "empty", 0), (5, "unweighted", 7), (6, "banned", 3)]
    weights_df = make_df(
        spark, [("a", 1.0), ("a", None), ("empty", 9.0), ("banned", 0.0)], WEIGHT_SCHEMA
    )
    docs = with_conflicting_columns(
        make_df(spark, rows, DOC_SIZE_SCHEMA),
        "size",
        "row",
        "number",
        "epoch",
        "target",
    )
    mix = mix_sources(docs, weights_df, col("tokens"), budget_share=5, max_epochs=2)

    expected = [(1, 8, 2), (1, 8, 2), (None, 4, 2), (2, 0, 2), (3, 0, 2)]
    expected += [(4, 0, 0), (5, 0, 0), (6, 0, 0)]
    assert_same_rows(mix.usage().select("row.doc_id", "taken", "epochs"), expected)
    assert mix.documents().select("row.*").columns == mix.rows().columns == docs.columns


def test_cyclic_weights_are_assigned_in_code_point_order_nulls_last(spark):
    sources = ["src10", "src2", "src2", None, "\uffff", "😀", "Z"]
    docs = make_df(spark, [(0, source) for source in sources], DOC_SIZE_SCHEMA)
    expected = [
        ("Z", 5),
        ("src10", 2),
        ("src2", 1),
        ("\uffff", 5),
        ("😀", 2),
        (None, 1),
    ]
    assert_same_rows(assign_cyclic_weights(docs, (5, 2, 1)), expected)


def test_word_count_splits_on_ascii_whitespace_only(spark):
    texts = [*EDGE_CASE_TEXTS, "a\u00a0b\x0bc", "word " * 500_000]
    assert evaluate(spark, word_count("text"), texts) == [
        0,
        0,
        0,
        1,
        1,
        3,
        2,
        3,
        2,
        500_000,
    ]


def test_running_total_handles_skewed_group_across_tasks(strained_spark):
    df = strained_spark.range(900).selectExpr(
        "id", "if(id % 9 = 0, NULL, 'large') AS group"
    )
    totals = with_running_total(df, "total", col("id"), ["id"], within=["group"])
    for group, ids in (
        (None, range(0, 900, 9)),
        ("large", [n for n in range(900) if n % 9]),
    ):
        actual = totals.where(col("group").eqNullSafe(group)).select("id", "total")
        assert_same_rows(actual, zip(ids, accumulate(ids)))


def test_sample_sources_are_within_one_document_of_target(spark, sample_dir):
    sizes = defaultdict(list)
    for doc in read_rows(sample_dir, "documents"):
        sizes[doc["source"]].append(len(doc["text"].encode().split()))
    totals = {source: sum(doc_sizes) for source, doc_sizes in sizes.items()}
    weights = {source: (5, 2, 1)[rank % 3] for rank, source in enumerate(sorted(sizes))}
    targets = compute_expected_targets(totals, weights, 1.5 * sum(totals.values()), 2)

    tokens_by_source = Counter()
    for row in collect_records(source_mix(spark, sample_dir)):
        assert (
            row["source_size"] == totals[row["source"]]
            and row["taken"] <= 2 * row["size"]
        )
        assert row["target"] == pytest.approx(targets[row["source"]])
        tokens_by_source[row["source"]] += row["taken"]
    assert all(
        abs(tokens_by_source[source] - targets[source]) <= max(sizes[source])
        for source in sizes
    )
