"""Reports on stored data quality check results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    count,
    count_distinct,
    count_if,
    every,
    try_divide,
    unix_micros,
    when,
)

from tarmac.operators.ordered import latest, with_preceding_aggregates
from tarmac.operators.quality import latest_checks
from tarmac.sources.store import read_table
from tarmac.tables import QUALITY_REPORTS


def latest_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the results of each run's latest validation, with readable titles."""
    return latest_checks(read_table(spark, data_dir, QUALITY_REPORTS))


def validation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each validation's outcome, check counts, and start and finish times."""
    reports = read_table(spark, data_dir, QUALITY_REPORTS)
    return reports.groupBy("validation_id").agg(
        every("passed").alias("all_passed"),
        count("*").alias("test_count"),
        count_if(~col("passed")).alias("failed_count"),
        count_distinct("run_id").alias("run_count"),
        F.min("checked_at").alias("started_at"),
        F.max("checked_at").alias("finished_at"),
    )


def failed_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each failed result with the time that check next passed for the same run."""
    results = _with_later_results(read_table(spark, data_dir, QUALITY_REPORTS))
    return results.filter(~col("passed")).drop("passed", "passed_next")


def check_flakiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often each check's outcome changes when the same run is revalidated."""
    passed = col("passed")
    passed_next = col("passed_next")
    rerun_count = count(passed_next)
    flip_count = count_if(passed != passed_next)
    results = _with_later_results(read_table(spark, data_dir, QUALITY_REPORTS))
    return results.groupBy("test_name").agg(
        count("*").alias("result_count"),
        count_if(~passed).alias("failure_count"),
        rerun_count.alias("rerun_count"),
        flip_count.alias("flip_count"),
        try_divide(flip_count, rerun_count).alias("flip_rate"),
        count_if(~passed & passed_next.isNull()).alias("failing_runs"),
    )


def _with_later_results(reports: DataFrame) -> DataFrame:
    """Add ``passed_next`` (next outcome) and ``resolved_at`` (next pass time) per run and check."""
    return with_preceding_aggregates(
        reports,
        ["run_id", "test_name"],
        [-unix_micros("checked_at"), bitwise_not("report_id")],
        passed_next=latest("passed"),
        resolved_at=latest(when(col("passed"), col("checked_at"))),
    )
