"""Tests for language identification on texts not used to fit the filters."""

import random
import zlib

import numpy as np
import pytest

from tarmac.llm.language import (
    NUM_HASHES,
    LanguageFilters,
    fit_language_filters,
    filter_by_language_score,
)
from tarmac.llm.queries import document_languages
from tests.llm.corpus import (
    assert_clashing_columns_preserved,
    create_df,
    generate_text,
    run_duckdb_query,
    with_clashing_columns,
)

pytestmark = pytest.mark.side_by_side
LABELLED_SCHEMA = "lang string, text string"

# Synthetic languages whose alphabets overlap by half. There are enough to need a multi-byte mask.
LETTERS = "abcdefghijklmnopqrstuvwxyzäöüабвгдежзиклмнопрсту"
ALPHABETS = {f"l{i}": LETTERS[4 * i : 4 * i + 8] for i in range(11)}
IDEOGRAPHS = "".join(map(chr, range(0x4E00, 0x4E00 + 3000)))


@pytest.fixture(scope="module")
def filters(spark):
    rng = random.Random(1)
    training_rows = [
        (lang, generate_text(rng, 400, letters)) for lang, letters in ALPHABETS.items()
    ] * 2
    return fit_language_filters(
        create_df(
            spark, [*training_rows, (None, "語語"), ("l0", None)], LABELLED_SCHEMA
        )
    )


def collect_predictions(spark, filters, texts) -> list[tuple[str, float]]:
    rows = create_df(spark, enumerate(texts)).select(filters.guess()).collect()
    return [tuple(row[0]) for row in rows]


def test_detects_language_of_unseen_texts_ignoring_case(spark, filters):
    rng = random.Random(2)
    texts = [
        generate_text(rng, 30, letters).upper() + " 12, 34!"
        for letters in ALPHABETS.values()
    ]
    languages, scores = zip(*collect_predictions(spark, filters, texts))
    assert list(languages) == list(ALPHABETS)
    assert all(0.7 < score <= 1 for score in scores)


def test_non_alphabetic_text_is_undetermined_and_unknown_script_scores_zero(
    spark, filters
):
    *non_alpha_predictions, (language, score) = collect_predictions(
        spark, filters, [None, "", " 12 ?_ ", "́", "語語"]
    )
    assert non_alpha_predictions == [("und", 0)] * 4
    assert language in ALPHABETS and score == 0


def test_long_texts_are_not_truncated(spark, filters):
    rng = random.Random(3)
    text = f"{generate_text(rng, 40_000, ALPHABETS['l0'])} {generate_text(rng, 60_000, ALPHABETS['l9'])}"
    assert collect_predictions(spark, filters, [text])[0][0] == "l9"


def test_false_positives_do_not_favour_saturated_filter(spark, filters):
    masks = filters.masks.value.copy()
    rates = filters.false_positive_rates.copy()
    masks[:, 0] |= np.random.default_rng(4).random(len(masks)) < 0.85
    rates[0] = np.mean(masks[:, 0] & 1) ** NUM_HASHES
    saturated_filters = LanguageFilters(
        filters.languages, spark.sparkContext.broadcast(masks), rates
    )
    rng = random.Random(5)
    language = "l0" if filters.languages[0] in ("l8", "l9", "l10") else "l9"
    text = f"{generate_text(rng, 300, ALPHABETS[language])} {generate_text(rng, 600, 'αβγδεζηθικλμνξοπρστυφχψω')}"
    assert rates[0] > 0.6
    assert collect_predictions(spark, saturated_filters, [text])[0][0] == language


def test_predicts_undetermined_without_usable_training_data(spark):
    for training_rows in [], [(None, "words"), ("en", "123")]:
        empty_filters = fit_language_filters(
            create_df(spark, training_rows, LABELLED_SCHEMA)
        )
        assert collect_predictions(spark, empty_filters, ["some words"]) == [("und", 0)]


def test_language_without_unique_ngrams_is_never_preferred(spark):
    training_rows = [(letter, letter) for letter in "abcdefghij"] + [
        ("mixed", "a b c d e f g h i j")
    ]
    filters = fit_language_filters(create_df(spark, training_rows, LABELLED_SCHEMA))
    assert collect_predictions(spark, filters, ["c"]) == [("c", 1)]


def test_filtering_leaves_retained_rows_unchanged(spark, filters):
    text = generate_text(random.Random(6), 30, ALPHABETS["l3"])
    docs_df = create_df(
        spark, [(1, text), (1, text), (None, text), (2, None), (3, "42"), (4, "語語")]
    )
    rows = filter_by_language_score(with_clashing_columns(docs_df), filters).collect()
    assert [(row.doc_id, row.text) for row in rows] == [
        (1, text),
        (1, text),
        (None, text),
    ]
    assert_clashing_columns_preserved(rows)


@pytest.mark.parametrize("documents", [20, 2000])
def test_retains_clean_large_alphabet_documents_across_corpus_sizes(spark, documents):
    # Synthetic texts of about 1,800 n-grams each, most of which are rare in the large alphabet.
    rng = random.Random(7)
    training_rows = [
        ("large", generate_text(rng, 100, IDEOGRAPHS)) for _ in range(documents)
    ]
    training_rows += [("small", generate_text(rng, 100)) for _ in range(20)]
    known_words = " ".join(text for _, text in training_rows[:documents]).split()
    clean_rows = [*training_rows, (None, " ".join(rng.sample(known_words, 100)))]
    docs_df = create_df(
        spark,
        [*clean_rows, (None, generate_text(rng, 100, "αβγδεζηθικλμνξοπρστυφχψω"))],
        LABELLED_SCHEMA,
    )

    filters = fit_language_filters(docs_df)
    retained_rows = filter_by_language_score(docs_df, filters).collect()
    assert len(retained_rows) == len(clean_rows)
    assert set(retained_rows) == set(clean_rows)
    assert filters.false_positive_rates.max() < 0.04


def test_learns_rare_word_despite_skewed_frequencies(spark):
    training_rows = [("xx", "abc " * 100_000), ("xx", "uvw")]
    filters = fit_language_filters(create_df(spark, training_rows, LABELLED_SCHEMA))
    assert collect_predictions(spark, filters, ["uvw"]) == [("xx", 1)]


def test_accuracy_on_held_out_sample_documents(spark, supplied):
    labels = dict(run_duckdb_query(supplied, "SELECT doc_id, lang FROM documents"))
    rows = document_languages(spark, supplied).collect()
    held_out = {doc_id: zlib.crc32(b"%d" % doc_id) % 5 == 0 for doc_id in labels}
    assert {row.doc_id: row.held_out for row in rows} == held_out
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        > 0.98
    )
