"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
from collections.abc import Iterable

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
DOCUMENT_SCHEMA = "doc_id long, text string"

# Column names that the operators use internally.
CLASHING_NAMES = (
    "_carried_0 _carried_1 owner place digest key node id size lot shard lines numbers ratio"
    " before guess cut count fingerprint"
).split()


def create_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str = DOCUMENT_SCHEMA
) -> DataFrame:
    """Create a DataFrame with at most three partitions."""
    return spark.createDataFrame(list(rows), schema).coalesce(3)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add columns that test for name collisions, each with its own name as its value."""
    return df.select("*", *(lit(name).alias(name) for name in [*CLASHING_NAMES, "a.b"]))


def assert_clashing_columns_preserved(rows: list, replaced: Iterable[str] = ()) -> None:
    assert rows
    for name in {*CLASHING_NAMES, "a.b"} - set(replaced):
        assert {row[name] for row in rows} == {name}


def generate_text(
    rng: random.Random, num_words: int, alphabet: str = "abcdefghiklmnoprstu"
) -> str:
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(num_words)
    )


def lowered_words(text: str | None) -> list[str]:
    return WORD_PATTERN.findall((text or "").encode().lower().decode())


def reference_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def run_duckdb_query(data_dir: str, query: str) -> list[tuple]:
    with duckdb.connect() as conn:
        for table in "documents", "embeddings", "labels":
            conn.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return conn.sql(query).fetchall()
