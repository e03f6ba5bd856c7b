"""Writer for a single JSON document containing arbitrarily large arrays."""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, concat, lit, struct, to_json, when

from tarmac.operators.keyed import union_all
from tarmac.runtime.files import Location
from tarmac.runtime.scratch import new_scratch_folder, scope

DOCUMENT_FILE = "document.json"
JSON_WRITE_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "ignoreNullFields": "false",
}


@dataclass(frozen=True)
class JsonArray:
    """A JSON array with one serialised ``item`` per row; ``order`` must be a unique sort key."""

    rows: DataFrame
    item: Column
    order: Sequence[str]


def as_json(*columns: str) -> Column:
    """Serialise columns as a JSON object with explicit nulls and microsecond UTC timestamps."""
    return to_json(struct(*columns), JSON_WRITE_OPTIONS)


def write_document(
    folder: str, header: Mapping[str, str], arrays: Mapping[str, JsonArray]
) -> None:
    """Write a JSON object containing the ``header`` fields and ``arrays`` to a new folder.

    Spark sorts the items and writes one per line. The part files are then streamed into
    ``document.json``, so the document is never held in memory.
    """
    spark = next(iter(arrays.values())).rows.sparkSession
    target = Location.of(spark, folder)
    if target.exists():
        raise FileExistsError(f"{target} exists already")
    items_df = union_all(
        array.rows.select(
            lit(section).alias("section"),
            struct(*array.order).alias(name),
            array.item.alias("item"),
        )
        for section, (name, array) in enumerate(arrays.items())
    ).withColumn("place", struct(*arrays))
    min_sort_keys_df = items_df.groupBy("section").agg(
        F.min("place").alias("first_place")
    )
    separator = when(col("place") == col("first_place"), "").otherwise(",")
    lines_df = items_df.join(broadcast(min_sort_keys_df), "section").select(
        "section", "place", concat(separator, "item").alias("line")
    )

    first_prefix, *other_prefixes = (f"{json.dumps(name)}: [" for name in arrays)
    fields = "".join(
        f"{json.dumps(name)}: {json.dumps(value)}, " for name, value in header.items()
    )
    delimiters = [
        "{" + fields + first_prefix,
        *(f"], {prefix}" for prefix in other_prefixes),
        "]}",
    ]
    delimiters_df = spark.tvf.posexplode(lit(delimiters)).toDF("section", "line")
    sorted_df = (
        union_all([lines_df, delimiters_df]).orderBy("section", "place").select("line")
    )
    with scope(spark):
        temp_dir = new_scratch_folder(spark, "document")
        sorted_df.write.text(str(temp_dir))
        part_files = sorted(
            (n for n in temp_dir.children() if n.startswith("part-")),
            key=_part_file_sort_key,
        )
        (target / DOCUMENT_FILE).write_joined(temp_dir / name for name in part_files)


def _part_file_sort_key(name: str) -> tuple[int, str]:
    return int(name.split("-")[1]), name
