"""Five-stage pipeline that converts raw documents into packed training sequences.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA_DIR OUTPUT

Each stage takes ``(spark, docs, sf_dir)``. All but the last preserve their input columns, and each
result is written to Parquet before the next stage reads it. Stages accept nulls in any column,
duplicate rows and empty tables, as documented by their operators in ``tarmac.llm``.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from tarmac.llm.jaccard import drop_near_duplicates
from tarmac.llm.language import fit_language_filters, filter_by_language_score
from tarmac.llm.lines import dedup_lines
from tarmac.llm.mixing import repeat_rows
from tarmac.llm.packing import assemble_sequences, pack_pieces
from tarmac.llm.queries import mix_by_words, read_table
from tarmac.llm.support.frames import stash_columns, restore_columns, stored
from tarmac.llm.support.words import WORD_PATTERN, word_count
from tarmac.llm.tokens import get_default_tokenizer_path, tokenize_into_chunks
from tarmac.runtime.scratch import new_scratch_folder, scope
from tarmac.runtime.session import build_session


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are not mostly in a corpus language or that contain no letters."""
    return filter_by_language_score(docs, fit_language_filters(docs))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines, keeping the first, and drop documents that lose all their words."""
    deduped_df = dedup_lines(stash_columns(docs, doc_id="doc_id", text="text"))
    filtered_df = deduped_df.filter(
        (col("n_removed") == 0) | col("text").rlike(WORD_PATTERN)
    )
    length_columns = (
        {"n_chars": length("text").cast("long")} if "n_chars" in docs.columns else {}
    )
    return restore_columns(filtered_df, docs, text=col("text"), **length_columns)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each group of near duplicates."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their weights. Each document keeps its ID and appears 0 to 3 times."""
    df = stash_columns(docs, doc_id="doc_id", source="source", size=word_count("text"))
    return restore_columns(
        repeat_rows(mix_by_words(df, col("size")), col("copies")), docs
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the token IDs of each document chunk and its position in a 2048-token sequence."""
    return pack_pieces(
        tokenize_into_chunks(docs, get_default_tokenizer_path()),
        short_pieces=docs.count(),
    )


STAGES = [
    ("language_id", identify_language),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("mixing", mix),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in a data directory."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_dir = new_scratch_folder(spark, name)
        with scope(spark):
            docs = stored(stage(spark, docs, sf_dir), stage_dir, bulky=True)
    return docs


if __name__ == "__main__":
    parser = ArgumentParser(
        description="Prepare a corpus and write its training sequences."
    )
    parser.add_argument("data_dir", help="a folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the sequences")
    arguments = parser.parse_args()
    assemble_sequences(run(build_session(), arguments.data_dir)).write.parquet(
        arguments.output
    )
