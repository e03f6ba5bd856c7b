"""Tests that each corpus pipeline stage processes the output of the previous stage."""

import random
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tarmac.llm.support.frames import stored
from tarmac.llm.tokens import get_default_tokenizer_path
from tests.llm.corpus import (
    assert_clashing_columns_preserved,
    create_df,
    generate_text,
    with_clashing_columns,
)

pytestmark = pytest.mark.side_by_side
DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def collect_stage_results(spark, docs_df) -> dict[str, list]:
    results, input_dtypes = {}, docs_df.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = stored(stage(spark, docs_df, "unused"))
        results[name] = docs_df.collect()
    return results


def test_removes_injected_defects_and_retains_clean_documents(spark):
    rng = random.Random(1)
    clean_docs = {
        doc_id: f"{generate_text(rng, 50)}\n{generate_text(rng, 50)}"
        for doc_id in range(24)
    }
    unique_text = generate_text(rng, 100)
    dirty_docs = {
        24: f"{clean_docs[0].splitlines()[0]}!\n{unique_text}",
        25: "12 34 56",
        26: "語語 語",
        27: clean_docs[1],
        28: clean_docs[2].replace("\n", " ") + " and more",
    }
    rows = [
        (doc_id, text, None if doc_id == 26 else "xx", f"s{doc_id % 3}", len(text))
        for doc_id, text in (clean_docs | dirty_docs).items()
    ]
    results = collect_stage_results(spark, create_df(spark, rows, DOCUMENT_SCHEMA))

    assert {row.doc_id for row in results["language_id"]} == {*clean_docs, 24, 27, 28}
    expected_docs = clean_docs | {24: unique_text}
    assert dict(row[:2] for row in results["line_dedup"]) == expected_docs | {
        28: dirty_docs[28]
    }
    assert all(row.n_chars == len(row.text) for row in results["line_dedup"])
    assert dict(row[:2] for row in results["near_dedup"]) == expected_docs
    assert Counter(row.source for row in results["mixing"]) == {
        "s0": 16,
        "s1": 6,
        "s2": 3,
    }
    decode = Tokenizer.from_file(str(get_default_tokenizer_path())).decode
    decoded_docs = [
        (r.doc_id, decode(np.frombuffer(r.ids, "<u4")[:-1])) for r in results["packing"]
    ]
    assert sorted(decoded_docs) == sorted(row[:2] for row in results["mixing"])


def test_handles_nulls_duplicate_rows_and_clashing_columns(spark):
    rng = random.Random(2)
    duplicate_text = generate_text(rng, 40)
    null_id_text = generate_text(rng, 40)
    long_text = generate_text(rng, 30_000)
    rows = [(1, duplicate_text, "xx", None, None)] * 2 + [
        (None, null_id_text, None, None, 3)
    ]
    rows += [
        (2, None, None, "s", None),
        (3, "", "xx", "s", 0),
        (4, long_text, "xx", None, 0),
    ]
    results = collect_stage_results(
        spark, with_clashing_columns(create_df(spark, rows, DOCUMENT_SCHEMA))
    )
    assert Counter(row.doc_id for row in results["mixing"]) == {1: 1, None: 1, 4: 1}
    assert {row.doc_id for row in results["packing"]} == {1, None, 4}
    assert_clashing_columns_preserved(results["mixing"])


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES[1:]])
def test_downstream_stages_accept_unfiltered_input(spark, stage):
    rows = [
        (1, None, None, None, None),
        (2, "", None, None, 0),
        (3, "word", None, None, 4),
    ]
    result_df = stage(spark, create_df(spark, rows, DOCUMENT_SCHEMA), "unused")
    assert sorted(row.doc_id for row in result_df.collect()) == [1, 2, 3]


def test_empty_input_returns_no_rows(spark, tmp_path):
    create_df(spark, [], DOCUMENT_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_packs_sample_documents_to_near_capacity(spark, supplied):
    fills = (
        corpus_pipeline.run(spark, supplied)
        .groupBy("sequence_id")
        .sum("length")
        .collect()
    )
    assert max(fill for _, fill in fills) == 2048
    assert np.mean([fill for _, fill in fills]) > 0.99 * 2048
