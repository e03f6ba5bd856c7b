"""Tests that line deduplication matches a brute-force comparison with all earlier lines."""

import random

import pytest

from tarmac.llm import lines
from tarmac.llm.lines import dedup_lines
from tarmac.llm.queries import deduplicated_lines
from tests.llm.corpus import (
    WORD_PATTERN,
    assert_clashing_columns_preserved,
    create_df,
    generate_text,
    run_duckdb_query,
    with_clashing_columns,
)

pytestmark = pytest.mark.side_by_side


def is_within_edit_distance(a: str, b: str, max_edits: int) -> bool:
    if a == b or not max_edits or abs(len(a) - len(b)) > max_edits:
        return a == b
    prefix_length = next(
        (i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b))
    )
    edit_offsets = (1, 1), (0, 1), (1, 0)
    return any(
        is_within_edit_distance(
            a[prefix_length + i :], b[prefix_length + j :], max_edits - 1
        )
        for i, j in edit_offsets
    )


def compute_brute_force_results(
    docs: list[tuple], max_edits: int = 1, min_length: int = 20
) -> list[tuple]:
    seen, results = set(), []
    for doc_id, text in sorted(docs):
        doc_lines = [] if text is None else text.split("\n")
        retained_lines = []
        for line in doc_lines:
            candidates = (s for s in seen if min(len(s), len(line)) >= min_length)
            if not WORD_PATTERN.search(line):
                retained_lines.append(line)
            elif line not in seen:
                retained_lines += (
                    []
                    if any(
                        is_within_edit_distance(line, candidate, max_edits)
                        for candidate in candidates
                    )
                    else [line]
                )
                seen.add(line)
        results.append(
            (
                doc_id,
                text and "\n".join(retained_lines),
                len(doc_lines),
                len(doc_lines) - len(retained_lines),
            )
        )
    return results


def assert_matches_brute_force(
    spark, texts: list, max_edits: int = 1, min_length: int = 20
) -> None:
    docs = list(enumerate(texts))[::-1]
    actual = dedup_lines(create_df(spark, docs), max_edits, min_length).collect()
    assert sorted(actual) == compute_brute_force_results(docs, max_edits, min_length)


def apply_random_edits(rng: random.Random, line: str, num_edits: int) -> str:
    for _ in range(num_edits):
        position = rng.randint(0, len(line))
        line = (
            line[:position]
            + rng.choice(["", "a", "é", "𝄞"])
            + line[position + rng.randint(0, 1) :]
        )
    return line


def test_keeps_first_occurrence_and_compares_against_original_input(spark):
    docs = [
        (1, "all rights reserved 2020\nyes\n\nyes"),
        (2, "all rights reserved 2021\nyet\n\n "),
        (3, "all rights reserved 2031\nall rights reserved 2002"),
    ]
    assert sorted(dedup_lines(create_df(spark, docs)).collect()) == [
        (1, "all rights reserved 2020\nyes\n", 4, 1),
        (2, "yet\n\n ", 4, 1),
        (3, "all rights reserved 2002", 2, 1),
    ]


@pytest.mark.parametrize("length", [16, 17, 20, 21, 129, 136])
def test_detects_single_edit_at_any_position(spark, length):
    rng, texts = random.Random(length), []
    for position in range(length + 1):
        for replacement, num_deleted in ("", 1), ("é", 0), ("é", 1):
            line = generate_text(rng, length)[:length]
            texts.append(
                f"{line}\n{line[:position]}{replacement}{line[position + num_deleted :]}"
            )
    actual = dedup_lines(
        create_df(spark, enumerate(texts)), min_fuzzy_length=0
    ).collect()
    assert {row.n_removed for row in actual} == {1}


@pytest.mark.parametrize(
    ("max_edits", "min_length", "words"),
    [(0, 20, 30), (1, 20, 60), (1, 0, 2), (2, 6, 5)],
)
def test_matches_brute_force_on_random_edits(spark, max_edits, min_length, words):
    rng = random.Random(words)
    base_lines = [
        generate_text(rng, rng.randint(0, words), "ab") for _ in range(25)
    ] + ["a" * 40, " ", "x\r"]
    texts = [
        "\n".join(
            apply_random_edits(rng, line, rng.randint(0, 3))
            for line in rng.choices(base_lines, k=i % 10)
        )
        for i in range(80)
    ]
    assert_matches_brute_force(spark, [*texts, None, "", "\n\n"], max_edits, min_length)


def test_handles_long_lines_and_high_line_counts(spark):
    rng = random.Random(1)
    long_line = generate_text(rng, 40_000)
    texts = [
        long_line,
        apply_random_edits(rng, long_line, 1),
        f"x{long_line[1:-1]}x",
        "same\nand same\n" * 20_000,
    ]
    assert_matches_brute_force(spark, texts)


def test_handles_null_and_duplicate_ids_and_clashing_columns(spark):
    docs_df = create_df(
        spark, [(None, "a\nb"), (2, "a\na"), (2, "a\na"), (3, "a\nc"), (3, None)]
    )
    rows = dedup_lines(with_clashing_columns(docs_df)).collect()
    expected = [(2, "a"), (2, "a"), (3, "c"), (3, None), (None, "b")]
    assert sorted((row[:2] for row in rows), key=str) == expected
    assert_clashing_columns_preserved(rows)


def test_empty_input_returns_no_rows(spark):
    assert dedup_lines(create_df(spark, [])).collect() == []


def test_deduplicates_sample_documents_without_python_udfs(
    spark, data_root, monkeypatch
):
    original_stored = lines.stored
    intermediate_dfs = []

    def stored_spy(df, *args, **kwargs):
        intermediate_dfs.append(df)
        return original_stored(df, *args, **kwargs)

    monkeypatch.setattr(lines, "stored", stored_spy)
    data_dir = str(data_root / "sf0.001")
    result_df = deduplicated_lines(spark, data_dir).select(
        "doc_id", "text", "n_lines", "n_removed"
    )
    docs = run_duckdb_query(data_dir, "SELECT doc_id, text FROM documents")
    assert sorted(result_df.collect()) == compute_brute_force_results(docs)
    plans = "".join(
        df._jdf.queryExecution().analyzed().toString()
        for df in [*intermediate_dfs, result_df]
    )
    assert not any(keyword in plans for keyword in ("Python", "Arrow", "Pandas"))
