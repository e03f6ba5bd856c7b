"""Audits of staged and published rows against their table constraints."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    count_if,
    inline,
    isnull,
    lit,
    sort_array,
    struct,
    zeroifnull,
)

from tarmac.operators import constraints
from tarmac.operators.joins import lookup_join, salted_lookup_join
from tarmac.operators.keyed import repeated_keys, union_all
from tarmac.operators.merging import POLICIES, STAGED_STRUCTS, distinct_staged
from tarmac.operators.quality import final_state_problems
from tarmac.sources.store import Snapshot, Store, read_table, read_tables
from tarmac.tables import (
    FLIGHTS,
    LOAD_RUNS,
    LOADED_TABLES,
    PASSENGERS,
    STAGED_ROWS,
    WAREHOUSE_TABLES,
    Table,
)

# Qualify rule names that would be ambiguous in a report covering all tables.
AUDIT_NAMES = {"status": "flight_status"}


def merge_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged flights owned by another run and staged bookings stored on another flight."""
    snapshot = Store(spark, data_dir).snapshot()
    tables = {"flight": FLIGHTS, "booking": PASSENGERS}
    return union_all(
        _find_collisions(snapshot, table, kind) for kind, table in tables.items()
    )


def _find_collisions(snapshot: Snapshot, table: Table, kind: str) -> DataFrame:
    id_col = table.id_column
    owner_col = POLICIES[table].owner
    staged = snapshot.read(STAGED_ROWS).select("stage_id", f"{STAGED_STRUCTS[table]}.*")
    stored = snapshot.read(table).select(id_col, col(owner_col).alias("stored_owner"))
    return (
        lookup_join(
            staged.select("stage_id", id_col, owner_col).distinct(),
            stored,
            [id_col],
            "inner",
        )
        .filter(col(owner_col) != col("stored_owner"))
        .select(
            "stage_id",
            lit(kind).alias("kind"),
            col(id_col).alias("item_id"),
            col(owner_col).alias("staged_owner"),
            "stored_owner",
        )
    )


def staged_constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that violate each table constraint, per staged batch."""
    staged_rows, flights, ledger = read_tables(
        spark, data_dir, STAGED_ROWS, FLIGHTS, LOAD_RUNS
    )
    staged = {table: distinct_staged(staged_rows, table) for table in LOADED_TABLES}
    violations = constraints.staged_violations(staged, flights, ledger)
    return violations.withColumnRenamed("batch", "stage_id")


def warehouse_constraint_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count published rows violating each foreign key and row check, in one pass per table."""
    return audit_rules(Store(spark, data_dir).snapshot())


def audit_rules(snapshot: Snapshot) -> DataFrame:
    """Run ``warehouse_constraint_audit`` against the given snapshot."""
    results = union_all(
        _count_rule_violations(snapshot, table) for table in WAREHOUSE_TABLES
    )
    return results.withColumn("passed", col("bad_rows") == 0)


def _count_rule_violations(snapshot: Snapshot, table: Table) -> DataFrame:
    df = snapshot.read(table)
    violation_conditions = constraints.failed_row_checks(table)
    if foreign_key := table.foreign_key:
        parents = constraints.parent_ids(table, snapshot.read(foreign_key.parent))
        parents = parents.withColumn("has_parent", lit(True))
        df = salted_lookup_join(df, parents, [foreign_key.column], table.id_column)
        violation_conditions[foreign_key.name] = isnull("has_parent")
    results = (
        struct(
            lit(AUDIT_NAMES.get(name, name)).alias("rule_name"),
            count("*").alias("rows_checked"),
            count_if(condition).alias("bad_rows"),
        )
        for name, condition in violation_conditions.items()
    )
    return df.agg(array(*results).alias("results")).select(inline("results"))


def warehouse_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the published rows that violate not-null or unique constraints, per table."""
    return audit_keys(Store(spark, data_dir).snapshot())


def audit_keys(snapshot: Snapshot) -> DataFrame:
    """Run ``warehouse_key_audit`` against the given snapshot."""
    results = union_all(
        _count_key_violations(snapshot.read(table), table) for table in WAREHOUSE_TABLES
    )
    return results.withColumn("passed", col("bad_rows") == 0)


def _count_key_violations(df: DataFrame, table: Table) -> DataFrame:
    violations = {
        "not_null": df.agg(count_if(constraints.lacks_value(table)).alias("row_count"))
    }
    for key in table.unique_keys:
        violations[f"unique({', '.join(key)})"] = repeated_keys(df, key)
    return union_all(
        counts.agg(
            lit(table.name).alias("table_name"),
            lit(rule).alias("rule_name"),
            zeroifnull(F.sum("row_count")).alias("bad_rows"),
        )
        for rule, counts in violations.items()
    )


def duplicate_flight_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find flight numbers that are duplicated within a run and service date."""
    flights = read_table(spark, data_dir, FLIGHTS)
    unique_key = FLIGHTS.also_unique
    return (
        lookup_join(
            flights, repeated_keys(flights, unique_key), unique_key, "left_semi"
        )
        .groupBy(*unique_key)
        .agg(
            count("*").alias("flight_count"),
            sort_array(collect_list("flight_id")).alias("flight_ids"),
        )
    )


def orphan_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find warehouse rows whose parent flight or run does not exist."""
    snapshot = Store(spark, data_dir).snapshot()
    return union_all(
        constraints.orphans(
            snapshot.read(table), table, snapshot.read(foreign_key.parent)
        ).select(
            lit(table.name).alias("table_name"),
            col(table.id_column).cast("string").alias("row_id"),
            col(foreign_key.column).alias("missing_parent"),
        )
        for table in WAREHOUSE_TABLES
        if (foreign_key := table.foreign_key)
    )


def final_state_exceptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List flights that did not depart from a B gate on their service date, with failed checks."""
    return (
        read_table(spark, data_dir, FLIGHTS)
        .withColumn("problems", final_state_problems())
        .filter(col("problems") != "")
        .select("flight_id", "source_run_id", "status", "gate", "problems")
    )
