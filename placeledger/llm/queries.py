"""Predefined jobs that apply the corpus operators to full tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_max,
    array_sort,
    coalesce,
    col,
    lit,
)

from placeledger.llm import recipe
from placeledger.llm.examples import Holdout
from placeledger.llm.hamming import find_nearest_codes, binary_quantize
from placeledger.llm.jaccard import SimilarityConfig, find_near_duplicate_groups
from placeledger.llm.licenses import LicenseScanner
from placeledger.llm.tables import read_table
from placeledger.llm.token_counts import UnigramCounter


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and the labelled examples behind its vote."""
    docs = read_table(spark, data_dir, "documents")
    model = recipe.train_toxicity_model(docs, read_table(spark, data_dir, "labels"))
    return _select_predictions(
        docs, recipe.TOXICITY_HOLDOUT, model.assess(), "vote", "evidence"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of high quality and its lowest-contributing feature."""
    docs = read_table(spark, data_dir, "documents")
    model = recipe.train_quality_model(docs, read_table(spark, data_dir, "labels"))
    return _select_predictions(docs, recipe.QUALITY_HOLDOUT, model.assess(), "weakest")


def _select_predictions(
    docs: DataFrame, holdout: Holdout, assessment: Column, *extra_fields: str
) -> DataFrame:
    return docs.select("doc_id", assessment.alias("assessment")).select(
        "doc_id",
        holdout.holds().alias("held_out"),
        "assessment.score",
        (col("assessment.score") >= recipe.DECISION_THRESHOLD)
        .cast("int")
        .alias("predicted"),
        *[f"assessment.{name}" for name in extra_fields],
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document adds to the weighted mix and its source's target."""
    mix = recipe.plan_mix_by_word_count(
        read_table(spark, data_dir, "documents"), ["doc_id", "source"]
    )
    return mix.usage().select(
        "row.doc_id", "size", "source_size", "target", "taken", "row.source", "epochs"
    )


def trigram_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents, linking pairs with word-trigram Jaccard similarity >= 0.9."""
    docs = read_table(spark, data_dir, "documents")
    return find_near_duplicate_groups(docs, SimilarityConfig(width=3, threshold=0.9))


TRIGRAM_COMPONENTS_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), placed AS (
    SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM worded
), shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word) OVER w, lead(word, 2) OVER w) AS shingle
    FROM placed WINDOW w AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place = 1 OR place <= n - 2
), sizes AS (
    SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY 1
), common AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id GROUP BY 1, 2
), links AS (
    SELECT one, other FROM common c JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * c.n >= 90 * (a.n + b.n - c.n)
), reach AS (
    SELECT doc_id, doc_id AS reached FROM sizes
    UNION
    SELECT doc_id, other FROM reach JOIN links ON one = reached
)
SELECT doc_id, n AS n_shingles,
    (SELECT min(reached) FROM reach WHERE reach.doc_id = sizes.doc_id) AS component_id,
    (SELECT count(*) FROM links WHERE one = doc_id) AS n_links
FROM sizes
"""


def hamming_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 nearest embeddings by sign-bit Hamming distance for each id divisible by 20."""
    embeddings = read_table(spark, data_dir, "embeddings")
    code = binary_quantize(col("embedding"))
    codes = embeddings.select(col("vec_id").alias("id"), code.alias("code"))
    return find_nearest_codes(codes, codes.where("id % 20 = 0"), k=10)


HAMMING_NEIGHBOURS_SQL = """
WITH codes AS (
    SELECT vec_id, array_to_string(
        [CASE WHEN x > 0 AND NOT isnan(x) THEN '1' ELSE '0' END FOR x IN embedding], ''
    )::BIT AS code
    FROM embeddings WHERE vec_id IS NOT NULL AND embedding IS NOT NULL
), distances AS (
    SELECT q.vec_id AS query_id, r.vec_id AS neighbour_id,
        bit_count(xor(q.code, r.code))::INT AS distance
    FROM codes q, codes r WHERE q.vec_id % 20 = 0
)
SELECT query_id,
    (row_number() OVER (PARTITION BY query_id ORDER BY distance, neighbour_id))::INT AS rank,
    neighbour_id, distance
FROM distances QUALIFY rank <= 10
"""


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's distinct licenses, a restricted-use flag and the match locations."""
    docs = read_table(spark, data_dir, "documents")
    return docs.select("doc_id", LicenseScanner().matches().alias("matches")).select(
        "doc_id",
        array_sort(array_distinct("matches.license")).alias("licenses"),
        array_contains("matches.family", "restricted").alias("restricted"),
        coalesce(array_max("matches.coverage"), lit(0.0)).alias("best_coverage"),
        "matches",
    )


def unigram_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the tokens in each document's best unigram segmentation."""
    path = recipe.tokenizer_path(recipe.COUNTING_VOCABULARY, tokenizer_dir)
    n_tokens = UnigramCounter.from_sentencepiece(path).token_count()
    docs = read_table(spark, data_dir, "documents")
    return docs.select("doc_id", "source", n_tokens.alias("n_tokens"))


def packing_layout(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's position in the training sequences and its checksum."""
    docs = read_table(spark, data_dir, "documents")
    return recipe.pack_with_checksums(docs, tokenizer_dir).drop("copy", "token_ids")
