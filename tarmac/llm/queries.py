"""Queries that run the corpus operators with production settings on tables in a data directory.

Each query takes ``(spark, data_dir)``, processes the full table and returns one row per input row,
token chunk or neighbour. Models are evaluated on held-out folds assigned by ``doc_id`` checksum.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    length,
    lit,
    log2,
    octet_length,
    sha2,
)

from tarmac.llm.embeddings import cluster_near_duplicate_vectors
from tarmac.llm.inner_products import quantise, top_inner_products
from tarmac.llm.jaccard import cluster_near_duplicates
from tarmac.llm.language import fit_language_filters
from tarmac.llm.lines import dedup_lines
from tarmac.llm.mixing import mix_sources
from tarmac.llm.packing import pack_pieces
from tarmac.llm.quality import fit_quality_model, text_statistics
from tarmac.llm.repeats import remove_repeated_substrings
from tarmac.llm.scoring import score_texts
from tarmac.llm.support.frames import alias_columns, stored, text_or_empty
from tarmac.llm.support.words import word_count
from tarmac.llm.tokens import get_default_tokenizer_path, tokenize_into_chunks

SOURCE_WEIGHTS = (5, 2, 1)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_in_fold(fold: int, num_folds: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``, equals ``fold``.

    Null ids match every fold.
    """
    assigned_fold = crc32(col("doc_id").cast("string").cast("binary")) % num_folds
    return coalesce(assigned_fold == fold, lit(True))


def mix_by_words(docs: DataFrame, size: Column) -> DataFrame:
    """Mix sources with the production weights, slightly favouring longer documents."""
    return mix_sources(docs, size, SOURCE_WEIGHTS, preference=log2(size + 1))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 100-byte substrings and report per-document counts and an output hash."""
    deduped = remove_repeated_substrings(
        read_table(spark, data_dir, "documents"), length=100
    )
    n_bytes = octet_length(text_or_empty()).cast("long")
    summary_cols = alias_columns(
        n_bytes=n_bytes,
        n_removed=n_bytes - length("kept"),
        n_spans=F.size("spans").cast("long"),
        kept_sha256=sha2("kept", 256),
    )
    return deduped.select("doc_id", *summary_cols)


def context_tree_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's probability under a model trained on 90% of the documents."""
    return score_texts(
        read_table(spark, data_dir, "documents"), held_out=is_in_fold(0, 10)
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of high quality, training on two thirds of the labels."""
    derived_cols = alias_columns(
        held_out=is_in_fold(1, 3), statistics=text_statistics()
    )
    docs = stored(
        read_table(spark, data_dir, "documents").select("doc_id", *derived_cols),
        bulky=True,
    )
    labels = read_table(spark, data_dir, "labels").select(
        "doc_id", col("quality").alias("label")
    )
    model = fit_quality_model(
        docs.filter(~col("held_out")).join(labels.distinct(), "doc_id")
    )
    scored = docs.select(
        "doc_id", "held_out", model.score(col("statistics")).alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents at a Jaccard similarity threshold of 0.8 over five-word shingles."""
    clusters = cluster_near_duplicates(read_table(spark, data_dir, "documents"))
    return clusters.select("doc_id", "n_shingles", "component_id")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on 80% of the documents."""
    docs = read_table(spark, data_dir, "documents")
    held_out = is_in_fold(0, 5)
    filters = fit_language_filters(docs.filter(~held_out))
    predictions = docs.select(
        "doc_id", *alias_columns(held_out=held_out, guess=filters.guess())
    )
    return predictions.select("doc_id", "held_out", "guess.*")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the words sampled from each document, with source weights cycling through 5, 2, 1."""
    docs = read_table(spark, data_dir, "documents")
    doc_sizes = docs.select("doc_id", "source", word_count("text").alias("size"))
    sampled_words = (col("size") * col("copies")).alias("taken")
    mixed = mix_by_words(doc_sizes, col("size"))
    return mixed.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies"
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize documents and return each chunk's position in packed 2048-token sequences."""
    docs = read_table(spark, data_dir, "documents")
    pieces = tokenize_into_chunks(docs, get_default_tokenizer_path()).withColumn(
        "ids_crc32", crc32("ids")
    )
    return pack_pieces(pieces.drop("ids"), short_pieces=docs.count())


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster same-label vectors at a cosine threshold of 0.93 and flag each representative."""
    clusters = cluster_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), threshold=0.93
    )
    is_representative = col("vec_id").eqNullSafe(col("component_id")).alias("kept")
    return clusters.select("vec_id", "n_links", "component_id", is_representative)


def top_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 5 neighbours by inner product for every 50th vector, quantising to 1/256."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select("vec_id", quantise("embedding", 256).alias("vector"))
    return top_inner_products(vectors.filter(col("vec_id") % 50 == 0), vectors, k=5)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines within one edit of an earlier line and return the cleaned documents."""
    deduped = dedup_lines(read_table(spark, data_dir, "documents"))
    return deduped.select("doc_id", "n_lines", "n_removed", "text")
