"""Tests for model quality on held-out labels, data leakage and score stability."""

from datetime import UTC, datetime
from itertools import product

import pytest
from pyspark.sql.functions import col, expr, lit

from placeledger.learning import harmful_edits, successors
from placeledger.learning.classifier import Classifier
from placeledger.queries.inputs import read_stored_history
from placeledger.queries.learned import learned_harmful_edits, learned_successor_match
from placeledger.sources.tables import read_table
from tests.support import collect_records, collect_row_counts


def column_by_id(result, column: str) -> dict:
    return {next(iter(row.values())): row[column] for row in collect_records(result)}


def held_out_auc(predictions, labels: dict) -> float:
    """Compute ROC AUC on the test split by comparing every positive with every negative."""
    scores = column_by_id(predictions, "score")
    splits = column_by_id(predictions, "split")
    test_ids = [key for key, split in splits.items() if split == "test"]
    neg, pos = (
        [scores[key] for key in test_ids if labels[key] == label] for label in (0, 1)
    )
    return sum((a > b) + (a == b) / 2 for a, b in product(pos, neg)) / (
        len(pos) * len(neg)
    )


def test_harmful_edits_score_higher_than_harmless_edits(spark, sample_dir, tmp_path):
    feed_df = read_table(spark, sample_dir, "unit_changes")
    history_df = read_stored_history(spark, sample_dir)
    labels_df = read_table(spark, sample_dir, "change_reviews")
    predictions = harmful_edits.train_and_score(
        feed_df, labels_df, history_df, str(tmp_path)
    ).toArrow()

    auc = held_out_auc(predictions, column_by_id(labels_df, "harmful"))
    assert auc > 0.8
    assert Classifier.load(spark, str(tmp_path)).test_auc == pytest.approx(
        auc, abs=0.01
    )
    rescored_df = harmful_edits.score(feed_df.union(feed_df), history_df, str(tmp_path))
    assert column_by_id(rescored_df, "score") == pytest.approx(
        column_by_id(predictions, "score")
    )


def test_true_successors_score_higher_without_label_leakage(
    spark, sample_dir, tmp_path
):
    pairs_df = read_table(spark, sample_dir, "successor_pairs")
    history_df = read_stored_history(spark, sample_dir)
    predictions = learned_successor_match(spark, sample_dir).toArrow()
    assert held_out_auc(predictions, column_by_id(pairs_df, "same_place")) > 0.9

    expected = pytest.approx(column_by_id(predictions, "score"), abs=1e-6)
    flipped_label = expr("if(pair_id % 4 = 0, 1 - same_place, same_place)")
    flipped_df = pairs_df.withColumn("same_place", flipped_label).repartition(3)
    assert (
        column_by_id(successors.learn(flipped_df, history_df, str(tmp_path)), "score")
        == expected
    )
    assert (
        column_by_id(successors.score(pairs_df, history_df, str(tmp_path)), "score")
        == expected
    )


def test_later_edits_do_not_leak_into_earlier_features(spark, awkward_dir):
    feed_df = read_table(spark, awkward_dir, "unit_changes")
    history_df = read_stored_history(spark, awkward_dir)
    earlier_df = feed_df.where(
        col("changed_at") <= datetime(2024, 6, 16, 23, 15, tzinfo=UTC)
    )
    earlier_features, all_features = (
        collect_row_counts(harmful_edits.build_edit_features(df, history_df))
        for df in (earlier_df, feed_df)
    )
    assert earlier_features and earlier_features < all_features


@pytest.mark.parametrize(
    ("job", "table", "key"),
    [
        (learned_harmful_edits, "unit_changes", "change_id"),
        (learned_successor_match, "successor_pairs", "pair_id"),
    ],
)
def test_malformed_input_gets_one_score_per_key(
    inputs, awkward_tables, job, table, key
):
    predictions = collect_records(job(*inputs["awkward"]))
    assert sorted(row[key] for row in predictions) == sorted(
        {row[key] for row in awkward_tables[table]}
    )
    assert all(0 <= row["score"] <= 1 for row in predictions)
    assert job(*inputs["empty"]).isEmpty()


def test_single_class_training_scores_all_pairs_one_half(spark, awkward_dir, tmp_path):
    pairs_df = read_table(spark, awkward_dir, "successor_pairs").withColumn(
        "same_place", lit(1)
    )
    predictions_df = successors.learn(
        pairs_df, read_stored_history(spark, awkward_dir), str(tmp_path)
    )
    assert set(column_by_id(predictions_df, "score").values()) == {0.5}


def test_held_out_labels_do_not_affect_edit_scores(spark, sample_dir, tmp_path):
    feed_df = read_table(spark, sample_dir, "unit_changes")
    history_df = read_stored_history(spark, sample_dir)
    labels_df = read_table(spark, sample_dir, "change_reviews")
    flipped_df = labels_df.withColumn(
        "harmful", expr("if(change_id % 4 = 0, 1 - harmful, harmful)")
    )
    baseline, actual = (
        column_by_id(
            harmful_edits.train_and_score(
                feed_df, reviews_df, history_df, str(tmp_path / name)
            ),
            "score",
        )
        for name, reviews_df in (("honest", labels_df), ("misled", flipped_df))
    )
    assert len(set(baseline.values())) > 100 and actual == pytest.approx(
        baseline, abs=1e-6
    )


def test_single_class_training_scores_all_edits_one_half(spark, awkward_dir, tmp_path):
    feed_df = read_table(spark, awkward_dir, "unit_changes")
    history_df = read_stored_history(spark, awkward_dir)
    labels_df = feed_df.selectExpr(
        "change_id", "int(change_id % 4 = 0) AS harmful"
    ).distinct()
    predictions_df = harmful_edits.train_and_score(
        feed_df, labels_df, history_df, str(tmp_path)
    )
    assert set(column_by_id(predictions_df, "score").values()) == {0.5}
