"""Model training jobs. These have no SQL equivalent; tests evaluate them on held-out labels."""

from pyspark.sql import DataFrame, SparkSession

from placeledger.learning import harmful_edits, successors
from placeledger.queries.inputs import read_stored_history
from placeledger.scratch import new_scratch_path
from placeledger.sources.tables import read_table


def learned_harmful_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a harmful-edit classifier on labelled edits and score every edit."""
    return harmful_edits.train_and_score(
        read_table(spark, data_dir, "unit_changes"),
        read_table(spark, data_dir, "change_reviews"),
        read_stored_history(spark, data_dir),
        new_scratch_path(spark, "harm-model"),
    )


def learned_successor_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on labelled pairs to predict if a new id replaces a removed one; score every pair."""
    pairs_df = read_table(spark, data_dir, "successor_pairs")
    history_df = read_stored_history(spark, data_dir)
    return successors.learn(
        pairs_df, history_df, new_scratch_path(spark, "successor-model")
    )
