"""Pipeline tests on a synthetic corpus with low-quality, toxic and duplicate documents."""

import random
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pytest

import corpus_pipeline
from placeledger.errors import InputError
from placeledger.llm import queries
from placeledger.llm.stages import run_stages
from placeledger.llm.tables import read_table
from placeledger.llm.texts import (
    BATCH_BYTES,
    BATCH_BYTES_SETTING,
    limit_arrow_batch_size,
)
from placeledger.scratch import materialize
from tests.llm.support import generate_prose, with_conflicting_columns, write_tables
from tests.support import assert_same_rows, collect_records

CLEAN = set(range(200))
JUNK = set(range(200, 240))
TOXIC = set(range(240, 280))
COPIES = set(range(280, 300))
EDGE_CASE_DOCS = {300: None, 301: "", None: "A row without an id."}


def make_corpus_tables() -> dict[str, list[tuple]]:
    rng = random.Random(18)
    texts = {
        n: generate_prose(rng, rng.randint(150, 300))
        for n in sorted(CLEAN | JUNK | TOXIC)
    }
    texts |= {n: texts[n].replace(" ", " ### ") for n in JUNK}
    texts |= {n: texts[n].replace(" the ", " zwyxer jyrk ", 3) for n in TOXIC}
    texts |= {n: texts[n - 280] + " Again." * (n % 2) for n in COPIES}
    texts[199] = generate_prose(rng, 20_000)
    sources = ["web", "web", "books", None]
    return {
        "documents": [
            (n, text, None, rng.choice(sources))
            for n, text in (texts | EDGE_CASE_DOCS).items()
        ],
        "labels": [
            (1, None, None),
            *((n, int(n not in JUNK), int(n in TOXIC)) for n in texts),
        ],
    }


def test_stages_produce_expected_rows_and_preserve_schema(spark, tmp_path):
    data_dir = write_tables(tmp_path, **make_corpus_tables())
    docs = with_conflicting_columns(
        read_table(spark, data_dir, "documents"), "score", "key", "row", "size"
    )
    docs = docs.union(docs.where("doc_id = 5"))
    input_dtypes, ids = docs.dtypes, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, data_dir))
        assert docs.dtypes == input_dtypes
        ids[name] = Counter(row.doc_id for row in docs.select("doc_id").collect())

    assert ids["quality"].keys() - EDGE_CASE_DOCS == CLEAN | TOXIC | COPIES
    assert ids["toxicity"].keys() == ids["quality"].keys() - TOXIC
    assert ids["near_duplicates"] == Counter(ids["toxicity"].keys() - COPIES)
    assert ids["mixing"].keys() <= ids["near_duplicates"].keys()
    assert set(ids["mixing"].values()) == {1, 2}
    pieces = collect_records(corpus_pipeline.STAGES[-1][1](spark, docs, data_dir))
    assert (
        Counter(piece["doc_id"] for piece in pieces if piece["start"] == 0)
        == ids["mixing"]
    )


def test_stages_handle_edge_case_rows_as_documented(spark, tmp_path):
    long_text = "word " * 100_000
    duplicate_row = (1, long_text, "en", "web", 5)
    null_row = (None,) * 5
    empty_text_rows = [(3, "", "en", "web", 0), (4, None, None, "web", None)]
    rows = [
        duplicate_row,
        duplicate_row,
        (2, long_text, None, "web", None),
        *empty_text_rows,
        null_row,
    ]
    data_dir = write_tables(tmp_path, documents=rows)
    docs = read_table(spark, data_dir, "documents")
    with ThreadPoolExecutor(3) as pool:
        results = pool.map(
            lambda s: s[1](spark, docs, data_dir).toArrow(), corpus_pipeline.STAGES
        )
    quality_filtered, toxicity_filtered, deduplicated, mixed, pieces = results

    assert_same_rows(quality_filtered, rows)
    assert_same_rows(toxicity_filtered, rows)
    assert_same_rows(deduplicated, [duplicate_row, *empty_text_rows, null_row])
    assert mixed["text"].to_pylist().count(long_text) == 5
    assert set(mixed["source"].to_pylist()) == {"web"}
    token_counts = pieces.group_by(["doc_id", "copy"]).aggregate([("length", "sum")])
    long_doc_counts = [(1, 0, 100_001), (1, 1, 100_001), (2, 0, 100_001)]
    assert_same_rows(
        token_counts, [*long_doc_counts, (3, 0, 1), (4, 0, 1), (None, 0, 1)]
    )


def test_failed_run_resumes_after_last_completed_stage(spark, tmp_path):
    data_dir = write_tables(tmp_path, documents=[(n, "text") for n in range(6)])
    work_dir, stage_calls = str(tmp_path / "work"), []

    def make_filter_stage(condition: str):
        def stage(_session, docs, _data_dir):
            stage_calls.append(condition)
            return materialize(docs).where(condition)

        return stage

    even_stage = ("even", make_filter_stage("doc_id % 2 = 0"))
    failing_condition = "assert_true(doc_id < 4) IS NULL"
    with pytest.raises(Exception, match="is not true"):
        run_stages(
            spark,
            [even_stage, ("positive", make_filter_stage(failing_condition))],
            data_dir,
            work_dir,
        )
    stages = [even_stage, ("positive", make_filter_stage("doc_id > 0"))]
    assert_same_rows(
        run_stages(spark, stages, data_dir, work_dir).select("doc_id"), [(2,), (4,)]
    )
    assert stage_calls == ["doc_id % 2 = 0", failing_condition, "doc_id > 0"]
    with pytest.raises(InputError, match="name a new folder"):
        run_stages(spark, stages, f"{data_dir}/other", work_dir)


def test_empty_tables_give_empty_results(spark, tmp_path):
    data_dir = write_tables(tmp_path)
    jobs = [
        corpus_pipeline.run,
        queries.toxicity_scores,
        queries.quality_scores,
        queries.source_mix,
        queries.trigram_components,
        queries.hamming_neighbours,
        queries.license_scan,
        queries.unigram_token_counts,
        queries.packing_layout,
    ]
    with ThreadPoolExecutor(3) as pool:
        assert list(
            pool.map(lambda job: collect_records(job(spark, data_dir)), jobs)
        ) == [[]] * len(jobs)


def test_arrow_batch_size_is_limited_unless_set_by_user(spark):
    def get_batch_sizes(batches):
        return (pa.record_batch({"size": [batch.nbytes]}) for batch in batches)

    session = spark.newSession()
    limit_arrow_batch_size(session)
    texts = session.range(0, 200, 1, 1).selectExpr(
        "concat(id, repeat('x', 100000)) AS text"
    )
    batch_sizes = [
        row.size for row in texts.mapInArrow(get_batch_sizes, "size bigint").collect()
    ]
    assert max(batch_sizes) < 1.1 * BATCH_BYTES and sum(batch_sizes) > 20_000_000

    session.conf.set(BATCH_BYTES_SETTING, "9m")
    limit_arrow_batch_size(session)
    assert session.conf.get(BATCH_BYTES_SETTING) == "9m"
