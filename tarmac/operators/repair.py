"""Split a warehouse table into valid and quarantined rows.

A row's ``cause`` is the first of these that applies:

``orphan``
    Its parent does not exist.
``rule``
    It fails a check constraint or is missing a required value.
``parent``
    Its parent is quarantined, for any cause.
``duplicate``
    An otherwise valid row has the same secondary unique key and a lower id.

Only keys are aggregated, producing two small lookup tables: invalid parents and duplicate keys.
As long as both can be broadcast, the rows themselves are classified without a shuffle.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, isnull, lit, when

from tarmac.functions.text import any_of
from tarmac.operators.constraints import failed_row_checks, lacks_value, parent_ids
from tarmac.operators.joins import flag_matches, salted_lookup_join
from tarmac.operators.keyed import aggregate_by
from tarmac.runtime.scratch import materialise
from tarmac.tables import Table


@dataclass(frozen=True)
class QuarantineSplit:
    """A table's input rows (``given``), valid rows (``kept``) and ``quarantined`` rows with causes."""

    given: DataFrame
    kept: DataFrame
    quarantined: DataFrame


def split_rows(
    rows: DataFrame, table: Table, parent_split: QuarantineSplit | None = None
) -> QuarantineSplit:
    """Split stored rows without modifying them; ``parent_split`` is the parent table's result."""
    if foreign_key := table.foreign_key:
        invalid_parents = _find_invalid_parents(rows, table, parent_split)
        classified = salted_lookup_join(
            rows, invalid_parents, [foreign_key.column], table.id_column
        )
    else:
        classified = rows.withColumn("parent_exists", lit(None).cast("boolean"))
    cause = (
        when(~col("parent_exists"), "orphan")
        .when(any_of([lacks_value(table), *failed_row_checks(table).values()]), "rule")
        .when(col("parent_exists"), "parent")
    )
    classified = classified.select(*table.columns, cause.alias("cause"))
    if table.also_unique:
        classified = _flag_duplicates(classified, table)
    valid_rows = classified.filter(isnull("cause")).drop("cause")
    return QuarantineSplit(
        rows, valid_rows, materialise(classified.filter(isnotnull("cause")))
    )


def _find_invalid_parents(
    rows: DataFrame, table: Table, parent_split: QuarantineSplit
) -> DataFrame:
    """Return the ids of missing or quarantined parents, distinguished by ``parent_exists``."""
    referenced_ids = rows.select(table.foreign_key.column).distinct()
    flagged = flag_matches(
        referenced_ids,
        parent_ids(table, parent_split.given),
        referenced_ids.columns,
        "parent_exists",
    )
    quarantined = parent_ids(table, parent_split.quarantined).withColumn(
        "parent_exists", lit(True)
    )
    return materialise(flagged.filter(~col("parent_exists")).unionByName(quarantined))


def _flag_duplicates(classified: DataFrame, table: Table) -> DataFrame:
    unique_key = table.also_unique
    id_column = table.id_column
    valid_rows = classified.filter(isnull("cause"))
    key_stats = aggregate_by(
        valid_rows, unique_key, lowest_id=F.min(id_column), row_count=count("*")
    )
    duplicate_keys = materialise(
        key_stats.filter(col("row_count") > 1).drop("row_count")
    )
    cause = coalesce("cause", when(col(id_column) > col("lowest_id"), "duplicate"))
    return salted_lookup_join(classified, duplicate_keys, unique_key, id_column).select(
        *table.columns, cause.alias("cause")
    )
