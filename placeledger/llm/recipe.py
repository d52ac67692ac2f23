"""Settings and preconfigured operators shared by the predefined jobs and the corpus pipeline."""

import os

from pyspark.sql import DataFrame
from pyspark.sql.functions import crc32

from placeledger.errors import InputError
from placeledger.llm.examples import Holdout
from placeledger.llm.mixing import MixPlan, assign_cyclic_weights, mix_sources
from placeledger.llm.packing import pack_documents
from placeledger.llm.quality import QualityModel, fit_quality
from placeledger.llm.texts import word_count
from placeledger.llm.tokenizing import Encoder
from placeledger.llm.toxicity import ToxicityModel, fit_toxicity

# Classifiers predict label 1 for scores at or above this threshold.
DECISION_THRESHOLD = 0.5
QUALITY_HOLDOUT = Holdout(folds=3, remainder=1)
TOXICITY_HOLDOUT = Holdout(folds=5, remainder=0)

SOURCE_WEIGHT_CYCLE = (5, 2, 1)
BUDGET_SHARE = 1.5
MAX_EPOCHS = 2

TOKENIZER_DIR_VARIABLE = "TOKENIZER_DIR"
PACKING_TOKENIZER = "word_bpe_49k.json"
COUNTING_VOCABULARY = "piece_bpe_32k.model"
END_OF_DOCUMENT_ID = 2
SEQUENCE_TOKENS = 4096


def tokenizer_path(file_name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a file in `tokenizer_dir`, which defaults to `$TOKENIZER_DIR`."""
    tokenizer_dir = tokenizer_dir or os.environ.get(TOKENIZER_DIR_VARIABLE)
    if not tokenizer_dir:
        raise InputError(
            f"set {TOKENIZER_DIR_VARIABLE} to the folder that holds {file_name}"
        )
    return os.path.join(tokenizer_dir, file_name)


def train_quality_model(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Train on the `quality` labels, excluding the holdout set."""
    return fit_quality(docs, QUALITY_HOLDOUT.training_labels(labels, "quality"))


def train_toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train on the `toxic` labels, excluding the holdout set."""
    return fit_toxicity(docs, TOXICITY_HOLDOUT.training_labels(labels, "toxic"))


def plan_mix_by_word_count(docs: DataFrame, columns: list[str]) -> MixPlan:
    """Plan the source mix by word count, passing through the given columns of `docs`."""
    weights = assign_cyclic_weights(docs, SOURCE_WEIGHT_CYCLE)
    limits = {"budget_share": BUDGET_SHARE, "max_epochs": MAX_EPOCHS}
    return mix_sources(docs, weights, word_count("text"), columns=columns, **limits)


def pack_with_checksums(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Run `pack_documents` and add `ids_crc32`, the checksum of each piece's token ids."""
    encoder = Encoder(
        tokenizer_path(PACKING_TOKENIZER, tokenizer_dir), END_OF_DOCUMENT_ID
    )
    return pack_documents(docs, encoder, window=SEQUENCE_TOKENS).select(
        *(
            "doc_id",
            "start",
            "length",
            crc32("token_ids").alias("ids_crc32"),
            "doc_tokens",
        ),
        *("sequence_id", "offset", "copy", "token_ids"),
    )
