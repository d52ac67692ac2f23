"""Train, persist and apply a binary classifier on a DataFrame of numeric features.

The model is a logistic regression. Unlike tree models, which bin their features from a sample, it
does not depend on partitioning, so scores are deterministic for a given input.
"""

import json
import logging
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, isnull, lit, zeroifnull

from placeledger.functions.labels import first_matching_label
from placeledger.sources.storage import Storage

logger = logging.getLogger(__name__)

# Hold out one in every N labelled rows, selected by id, for model evaluation.
HOLDOUT_MODULUS = 4
_MODEL_FILE = "model.json"


def numeric_features(features: Mapping[str, Column]) -> list[Column]:
    """Cast boolean and numeric features to named double columns, replacing null with zero."""
    return [
        zeroifnull(value.cast("double")).alias(name) for name, value in features.items()
    ]


def assign_split(id_col: str, label_col: str) -> Column:
    """Assign each row to the 'unlabelled', 'test' or 'train' split."""
    is_holdout = col(id_col) % HOLDOUT_MODULUS == 0
    return first_matching_label(
        {"unlabelled": isnull(label_col), "test": is_holdout}, "train"
    )


@dataclass(frozen=True)
class Classifier:
    """A fitted model and its evaluation metrics.

    Attributes:
        weights: The coefficient of each feature column in the positive-class log-odds.
        intercept: The log-odds when all features are zero.
        n_train: The number of training rows.
        n_test: The number of test rows.
        test_auc: The ROC AUC on the test split, or None unless it contains both classes.
    """

    weights: Mapping[str, float]
    intercept: float
    n_train: int
    n_test: int
    test_auc: float | None = None

    @classmethod
    def fit(
        cls, df: DataFrame, feature_cols: Sequence[str], label_col: str
    ) -> "Classifier":
        """Fit on rows where `split` is 'train' and evaluate on rows where it is 'test'.

        Unless the training split contains both classes, all weights are zero and all scores 0.5.
        """
        stats_df = df.groupBy("split").agg(
            F.count(label_col), F.min(label_col), F.max(label_col)
        )
        split_stats = {
            split: (count, min_label != max_label)
            for split, count, min_label, max_label in stats_df.collect()
        }
        n_train, can_train = split_stats.get("train", (0, False))
        n_test, can_test = split_stats.get("test", (0, False))

        weights = [0.0] * len(feature_cols)
        intercept = 0.0
        if can_train:
            assembler = VectorAssembler(
                inputCols=list(feature_cols), outputCol="features"
            )
            estimator = LogisticRegression(
                labelCol=label_col, regParam=0.01, maxIter=100, tol=1e-8
            )
            model = estimator.fit(
                assembler.transform(df.where(col("split") == "train"))
            )
            weights = model.coefficients.toArray().tolist()
            intercept = model.intercept
        fitted = cls(
            dict(zip(feature_cols, weights, strict=True)), intercept, n_train, n_test
        )
        if can_test:
            predictions_df = fitted.score(df.where(col("split") == "test"))
            evaluator = BinaryClassificationEvaluator(
                rawPredictionCol="score", labelCol=label_col
            )
            fitted = replace(fitted, test_auc=evaluator.evaluate(predictions_df))
        logger.info(
            "learned %s from %d rows; held-out AUC %s",
            label_col,
            n_train,
            fitted.test_auc,
        )
        return fitted

    def score(self, df: DataFrame) -> DataFrame:
        """Replace the feature columns with `score`, the predicted positive-class probability."""
        terms = (col(feature) * weight for feature, weight in self.weights.items())
        log_odds = sum(terms, lit(self.intercept))
        return df.withColumn("score", 1 / (1 + exp(-log_odds))).drop(*self.weights)

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Save the classifier to `model_dir`, which must not already contain one."""
        model_json = json.dumps(asdict(self), indent=2)
        Storage(spark, model_dir).write_text(f"{model_dir}/{_MODEL_FILE}", model_json)

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "Classifier":
        """Load a classifier written by `save`."""
        return cls(
            **json.loads(
                Storage(spark, model_dir).read_text(f"{model_dir}/{_MODEL_FILE}")
            )
        )
