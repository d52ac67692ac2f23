"""Score edits for harmfulness so that suspicious ones can be withheld from the history.

Features describe how an edit changes the unit's previous state, and the editor's prior activity.
No future data is used, so an edit can be scored as soon as it arrives.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    greatest,
    isnotnull,
    isnull,
    length,
    log1p,
    struct,
    unix_seconds,
    when,
)

from placeledger.functions.dates import SECONDS_PER_HOUR
from placeledger.functions.text import edit_similarity, name_key
from placeledger.learning.classifier import Classifier, numeric_features, assign_split
from placeledger.model import OPEN_END_DATE
from placeledger.operators.feed import DELETE, latest_changes, valid_changes
from placeledger.operators.groups import KeyGroups, apply_per_key
from placeledger.operators.skew import HotKeys, skew_join
from placeledger.operators.views import as_of
from placeledger.scratch import materialize

_VALUE_COLUMNS = ("par_osm_id", "name", "level")
# Patterns that rarely occur in legitimate names.
_SUSPICIOUS_NAME_PATTERNS = {
    "shouts": r"\A\P{Ll}*\p{Lu}{3}\P{Ll}*\z",
    "exclaims": r"[!?]",
    "has_digits": r"\p{Nd}",
    "stutters": r"(\S)\1\1",
    "unpronounceable": r"[b-df-hj-np-tv-xz]{4}",
}


def train_and_score(
    feed_df: DataFrame, labels_df: DataFrame, history_df: DataFrame, model_dir: str
) -> DataFrame:
    """Train a model on `labels_df`, save it, and return each edit's split and score."""
    features_df = build_edit_features(feed_df, history_df)
    examples_df = features_df.join(
        labels_df.select("change_id", "harmful"), "change_id", "left"
    )
    examples_df = materialize(
        examples_df.withColumn("split", assign_split("change_id", "harmful"))
    )
    classifier = Classifier.fit(
        examples_df, features_df.drop("change_id").columns, "harmful"
    )
    classifier.save(feed_df.sparkSession, model_dir)
    return classifier.score(examples_df).select("change_id", "split", "score")


def score(feed_df: DataFrame, history_df: DataFrame, model_dir: str) -> DataFrame:
    """Score the edits in `feed_df` with a saved model."""
    return Classifier.load(feed_df.sparkSession, model_dir).score(
        build_edit_features(feed_df, history_df)
    )


def build_edit_features(feed_df: DataFrame, history_df: DataFrame) -> DataFrame:
    """Return one feature row per `change_id`, including for malformed feed rows."""
    edits_df = _with_edit_context(feed_df, history_df).withColumns(
        _comparison_columns()
    )
    hour = floor(unix_seconds("changed_at") / SECONDS_PER_HOUR).alias("hour")
    features_df = edits_df.select(
        "change_id", "editor_id", hour, *numeric_features(_edit_feature_columns())
    )
    return _with_editor_stats(materialize(features_df)).drop("editor_id", "hour")


def _with_edit_context(feed_df: DataFrame, history_df: DataFrame) -> DataFrame:
    """Join each edit to its id's `previous` change, the `stored` unit, and the new `parent`."""

    def with_previous(df: DataFrame, groups: KeyGroups) -> DataFrame:
        latest_df = latest_changes(df, col("changed_at").alias("instant"))
        return groups.with_neighbours(
            latest_df, ["instant"], ["is_absent", *_VALUE_COLUMNS]
        )

    changes_df = valid_changes(feed_df)
    previous_df = apply_per_key(
        changes_df, HotKeys.find(changes_df, ["osm_id"]), with_previous
    )
    stored_df = as_of(history_df, OPEN_END_DATE).select(
        "osm_id", struct(*_VALUE_COLUMNS).alias("stored")
    )
    edits_df = feed_df.distinct()
    for lookup_df, join_keys in (
        (stored_df, ["osm_id"]),
        (
            previous_df.select("osm_id", "changed_at", "previous"),
            ["osm_id", "changed_at"],
        ),
        (stored_df.toDF("par_osm_id", "parent"), ["par_osm_id"]),
    ):
        edits_df = skew_join(
            edits_df, lookup_df, join_keys, hot=HotKeys.find(feed_df, join_keys)
        )
    return edits_df


def _comparison_columns() -> dict[str, Column]:
    """Build columns for each field's old value and whether the edit changes or restores it."""
    columns = {}
    for column in _VALUE_COLUMNS:
        new_value = col(column)
        stored_value = col(f"stored.{column}")
        old_value = when(isnull("previous"), stored_value).otherwise(
            col(f"previous.{column}")
        )
        is_changed = ~col("op").eqNullSafe(DELETE) & ~new_value.eqNullSafe(old_value)
        columns[f"old_{column}"] = old_value
        columns[f"changes_{column}"] = is_changed
        columns[f"restores_{column}"] = is_changed & (
            new_value == stored_value
        ).eqNullSafe(True)
    return columns


def _edit_feature_columns() -> dict[str, Column]:
    def is_changed(column: str) -> Column:
        return col(f"changes_{column}")

    def is_restored(column: str) -> Column:
        return col(f"restores_{column}")

    is_upsert = ~col("op").eqNullSafe(DELETE)
    existed = coalesce(~col("previous.is_absent"), isnotnull("stored"))
    name, old_name = col("name"), col("old_name")
    is_rename = existed & is_changed("name") & name.isNotNull() & ~is_restored("name")
    is_move = existed & is_changed("par_osm_id") & ~is_restored("par_osm_id")
    seconds_since_previous = unix_seconds("changed_at") - unix_seconds(
        "previous.instant"
    )
    length_delta = length(name) - length(old_name)

    features = {
        "deletes": ~is_upsert,
        "deletes_unknown": ~is_upsert & ~existed,
        "creates": is_upsert & ~existed,
        "unnamed": is_upsert & name.isNull(),
        "clears_name": is_changed("name") & name.isNull(),
        "fills_name": is_rename & old_name.isNull(),
        "restores_name": is_restored("name"),
        "renames": is_rename,
        "respells": is_rename & (name_key(name) == name_key(old_name)),
        "appends": is_rename & name.startswith(old_name) & (length_delta > 2),
        "truncates": is_rename & old_name.startswith(name) & (length_delta < -2),
        "name_distance": when(
            is_rename, 1 - edit_similarity(name_key(name), name_key(old_name))
        ),
        "restores_parent": is_restored("par_osm_id"),
        "moves": is_move,
        "clears_parent": is_move & isnull("par_osm_id"),
        "moves_to_unknown": is_move & isnotnull("par_osm_id") & isnull("parent"),
        "moves_below_own_level": is_move & (col("parent.level") >= col("level")),
        "changes_level": existed & is_changed("level"),
        "follows_quickly": seconds_since_previous < SECONDS_PER_HOUR,
        "anonymous": isnull("editor_id"),
    }
    for pattern_name, pattern in _SUSPICIOUS_NAME_PATTERNS.items():
        new_matches = name.rlike(pattern)
        old_matches = old_name.rlike(pattern).eqNullSafe(True)
        features[f"now_{pattern_name}"] = (
            is_changed("name") & new_matches & ~old_matches
        )
        features[f"no_longer_{pattern_name}"] = (
            is_changed("name") & old_matches & ~new_matches
        )
    return features


def _with_editor_stats(edits_df: DataFrame) -> DataFrame:
    """Add the editor's edit volume and suspicious edit rate over all preceding hours.

    Edits are pre-aggregated by editor and hour to keep windows small even for high-volume editors.
    """
    suspect_cols = [
        "clears_name",
        "appends",
        *(f"now_{pattern_name}" for pattern_name in _SUSPICIOUS_NAME_PATTERNS),
    ]
    prior_hours_window = (
        Window.partitionBy("editor_id")
        .orderBy("hour")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    n_edits = F.sum("n_edits").over(prior_hours_window)
    n_suspect = F.sum("n_suspect").over(prior_hours_window)
    editor_features = {
        "editor_experience": log1p(n_edits),
        "editor_suspect_share": n_suspect / (n_edits + 2),
    }
    stats_df = (
        edits_df.groupBy("editor_id", "hour")
        .agg(
            count("*").alias("n_edits"),
            F.sum(greatest(*suspect_cols)).alias("n_suspect"),
        )
        .dropna()
        .select("editor_id", "hour", *numeric_features(editor_features))
    )
    return skew_join(edits_df, stats_df, ["editor_id", "hour"]).fillna(
        0.0, list(editor_features)
    )
