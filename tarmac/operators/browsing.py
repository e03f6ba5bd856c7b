"""Build the first page of each run's raw records for display in the dashboard."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, every, lit, posexplode, size

from tarmac.operators.joins import lookup_join
from tarmac.operators.parsing import with_raw_fields

PAGE_SIZE = 500


def get_first_page_keys(runs: DataFrame) -> DataFrame:
    """Return the first ``PAGE_SIZE`` entries of each run's ``raw_keys``, including duplicates."""
    pages = runs.select(
        "run_id",
        (size("raw_keys") > PAGE_SIZE).alias("truncated"),
        F.slice("raw_keys", 1, PAGE_SIZE).alias("page"),
    )
    entries = pages.select(
        "run_id", "truncated", posexplode("page").alias("index", "raw_key")
    )
    return entries.withColumn("list_position", col("index") + 1).drop("index")


def build_first_page(
    page_keys: DataFrame, envelopes: DataFrame, members: Sequence[str]
) -> DataFrame:
    """Join each page entry to its ``payload`` and the JSON fields listed in ``members``.

    An entry is marked ``shown`` if its payload is a JSON object and all entries up to and
    including it have ``landed``. The window for this check is bounded by the page size. Payloads
    are parsed before the join, so they are shuffled only if the caller keeps that column.
    """
    payloads = envelopes.select("raw_key", "payload", lit(True).alias("landed"))
    parsed = with_raw_fields(payloads, members).hint("merge")
    entries = lookup_join(page_keys, parsed, ["raw_key"]).fillna(False, ["landed"])
    cumulative_window = Window.partitionBy("run_id").orderBy("list_position")
    is_shown = col("is_object") & every("landed").over(cumulative_window)
    return entries.withColumn("shown", is_shown)
