"""Score whether a new id is the successor of a removed id, even if its name or parent changed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, log1p, when

from placeledger.functions.text import edit_similarity, jaccard, name_key, trigrams
from placeledger.learning.classifier import Classifier, numeric_features, assign_split
from placeledger.operators.lineage import first_and_last_versions
from placeledger.operators.skew import HotKeys, skew_join
from placeledger.scratch import materialize


def learn(pairs_df: DataFrame, history_df: DataFrame, model_dir: str) -> DataFrame:
    """Train a model on the `same_place` label, save it, and return each pair's split and score."""
    features_df = with_features(pairs_df, history_df)
    feature_cols = features_df.drop(*pairs_df.columns).columns
    examples_df = materialize(
        features_df.withColumn("split", assign_split("pair_id", "same_place"))
    )
    classifier = Classifier.fit(examples_df, feature_cols, "same_place")
    classifier.save(pairs_df.sparkSession, model_dir)
    return classifier.score(examples_df).select("pair_id", "split", "score")


def score(pairs_df: DataFrame, history_df: DataFrame, model_dir: str) -> DataFrame:
    """Add a `score` to each (`old_osm_id`, `new_osm_id`) pair using a saved model."""
    return Classifier.load(pairs_df.sparkSession, model_dir).score(
        with_features(pairs_df, history_df)
    )


def with_features(pairs_df: DataFrame, history_df: DataFrame) -> DataFrame:
    """Add features comparing the old id's last version with the new id's first version."""
    first_last_df = first_and_last_versions(history_df)
    joined_df = pairs_df
    for join_key, version_col in (("old_osm_id", "last"), ("new_osm_id", "first")):
        versions_df = first_last_df.select(col("osm_id").alias(join_key), version_col)
        joined_df = skew_join(
            joined_df, versions_df, [join_key], hot=HotKeys.find(pairs_df, [join_key])
        )
    features = _comparison_features(col("last"), col("first"))
    return joined_df.select(*pairs_df.columns, *numeric_features(features))


def _comparison_features(old: Column, new: Column) -> dict[str, Column]:
    old_name = name_key(old["name"])
    new_name = name_key(new["name"])
    name_similarity = edit_similarity(old_name, new_name)
    days_apart = F.abs(datediff(new["valid_from"], old["valid_to"]))
    same_run = days_apart <= 1
    same_parent = old["par_osm_id"].eqNullSafe(new["par_osm_id"])
    return {
        "both_known": old.isNotNull() & new.isNotNull(),
        "both_unnamed": old_name.isNull() & new_name.isNull(),
        "one_unnamed": old_name.isNull() != new_name.isNull(),
        "same_name": old_name == new_name,
        "name_similarity": name_similarity,
        "shared_trigrams": jaccard(trigrams(old_name), trigrams(new_name)),
        "same_parent": same_parent,
        "same_level": old["level"] == new["level"],
        "same_run": same_run,
        "time_apart": log1p(days_apart),
        "same_run_and_parent": same_run & same_parent,
        "same_run_name_similarity": when(same_run, name_similarity),
    }
