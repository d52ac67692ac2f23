"""Sampling of labelled documents for classifier training."""

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    crc32,
    shiftrightunsigned,
    xxhash64,
)

from placeledger.scratch import materialize_and_measure

DEFAULT_MAX_EXAMPLES = 20_000


class Holdout(NamedTuple):
    """A holdout fold: documents where the CRC-32 of the id string modulo `folds` is `remainder`."""

    folds: int
    remainder: int

    def holds(self) -> Column:
        """Return whether the row's `doc_id` is held out, or null for a null id."""
        return crc32(col("doc_id").cast("string")) % self.folds == self.remainder

    def training_labels(self, labels: DataFrame, label_col: str) -> DataFrame:
        """Select `doc_id` and `label_col`, renamed to `label`, from rows outside the holdout."""
        return labels.where(~self.holds()).select(
            "doc_id", col(label_col).alias("label")
        )


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample up to `max_examples` documents by id hash, returning `doc_id`, `label` and `text`.

    Labels other than 0 and 1, ids with conflicting labels, null ids and ids without a document are
    ignored. Duplicate ids keep the lexicographically smallest text.
    """
    labelled, (n_labelled,) = materialize_and_measure(
        labels.select("doc_id", col("label").cast("int"))
        .where(col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"), F.max("label").alias("highest"))
        .where("label = highest")
        .join(docs.select("doc_id").distinct(), "doc_id", "semi"),
        count("*"),
    )
    id_hash = shiftrightunsigned(xxhash64("doc_id"), 1)
    # The final sort runs in a single task, so prefilter to hashes low enough to make the sample.
    is_candidate = id_hash <= 2.0**63 * (2 * max_examples + 100) / max(n_labelled, 1)
    sampled = (
        labelled.where(is_candidate).orderBy(id_hash, "doc_id").limit(max_examples)
    )
    return (
        docs.select("doc_id", "text")
        .join(broadcast(sampled), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.min("text").alias("text"))
    )


def logistic(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)
