"""From raw documents to packed training sequences: filter, deduplicate, mix and pack.

Each stage takes the Spark session, the previous stage's output, and the input table directory,
which holds the classifier labels. All stages except the last preserve their input columns,
regardless of column names. Every stage processes texts without truncation, treats null text as an
empty string, and returns an empty DataFrame for empty input.
"""

import argparse
import logging

from pyspark.sql import DataFrame, SparkSession

from placeledger.llm import recipe
from placeledger.llm.jaccard import SimilarityConfig, drop_near_duplicates
from placeledger.llm.stages import run_stages
from placeledger.llm.tables import read_table
from placeledger.llm.texts import limit_arrow_batch_size
from placeledger.session import build_session


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose quality score is at or above the threshold.

    Scores depend only on the text, so duplicate rows get the same result and null ids are allowed.
    All documents are kept if there are no labels.
    """
    limit_arrow_batch_size(spark)
    model = recipe.train_quality_model(docs, read_table(spark, sf_dir, "labels"))
    return docs.where(model.score() >= recipe.DECISION_THRESHOLD)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose nearest-neighbour toxicity score is at or above the threshold.

    Scores depend only on the text, so duplicate rows get the same result and null ids are allowed.
    All documents are kept if there are no labels.
    """
    limit_arrow_batch_size(spark)
    model = recipe.train_toxicity_model(docs, read_table(spark, sf_dir, "labels"))
    return docs.where(model.score() < recipe.DECISION_THRESHOLD)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster (word 5-gram Jaccard similarity >= 0.8).

    Null ids sort last. Texts with no words match nothing and are kept, but rows with the same id
    and text are still deduplicated.
    """
    limit_arrow_batch_size(spark)
    return drop_near_duplicates(docs, SimilarityConfig(width=5, threshold=0.8))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents by source weight, returning each zero, one or two times.

    Null is treated as its own source, rows with duplicate or null ids are separate documents, and
    ties in finish time are broken by source. Texts with no words use none of the budget; a source
    containing only such texts is excluded.
    """
    return recipe.plan_mix_by_word_count(docs, ["*"]).rows()


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split each row into training sequence segments with their token ids.

    The `copy` column distinguishes rows with duplicate or null ids. An empty text yields only the
    end token. Among equally similar documents, the lowest id is added to a window first.
    """
    limit_arrow_batch_size(spark)
    return recipe.pack_with_checksums(docs)


STAGES = [
    ("quality", keep_good),
    ("toxicity", drop_toxic),
    ("near_duplicates", deduplicate),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run all stages on `documents`, writing each result as Parquet for the next stage to read.

    If `work_dir` is set, results are persisted there so an interrupted run can be resumed.
    """
    return run_stages(spark, STAGES, sf_dir, work_dir)


def main() -> None:
    """Run or resume the pipeline on the directories given on the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="folder of the Parquet tables `documents` and `labels`"
    )
    parser.add_argument(
        "work", help="folder for each stage's result; `packing` gets the pieces"
    )
    arguments = parser.parse_args()
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("placeledger").setLevel(logging.INFO)
    run(build_session(), arguments.tables, arguments.work)


if __name__ == "__main__":
    main()
