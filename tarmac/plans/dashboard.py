"""Operations dashboard views. Passing a ``run_id`` restricts a view to that run."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    avg,
    coalesce,
    col,
    contains,
    count,
    count_if,
    explode,
    inline,
    isnull,
    lit,
    lower,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from tarmac.functions import labels
from tarmac.functions.text import sha256
from tarmac.operators.browsing import build_first_page, get_first_page_keys
from tarmac.operators.flights import (
    build_board_rows,
    filter_child_rows,
    with_airports,
    with_latest_delay,
)
from tarmac.operators.joins import broadcast_if_small, lookup_join, salted_lookup_join
from tarmac.operators.keyed import first_by_key, last_by_key
from tarmac.operators.manifests import join_manifest_records
from tarmac.operators.ordered import with_row_number
from tarmac.operators.parsing import with_typed_fields, with_raw_fields
from tarmac.operators.quality import latest_checks
from tarmac.operators.screening import CONTENT_ORDER, FLIGHT_KEY
from tarmac.runtime.scratch import materialise
from tarmac.sources.lake import (
    read_lake_for_runs,
    read_manifests,
    read_runs,
    read_by_key_ranges,
)
from tarmac.sources.store import Snapshot, Store, read_table, read_tables
from tarmac.tables import (
    AIRPORTS,
    DELAYS,
    FLIGHTS,
    LOAD_RUNS,
    PASSENGERS,
    QUALITY_REPORTS,
    RAW_ENVELOPES,
)

FLIGHT_EVENT_KEY = ["run_id", "flight_id", "event_id"]
DEFAULT_SEARCH_TERMS = ("port", "ZQX1", "ÉLOW", "qwz qbf", "q.z", "undefined")


def _read_flight_tables(snapshot: Snapshot, run_id: str | None) -> list[DataFrame]:
    """Read flights, delays and passengers, applying any ``run_id`` filter before aggregation."""
    if run_id is None:
        return [snapshot.read(table) for table in (FLIGHTS, DELAYS, PASSENGERS)]
    flights = materialise(snapshot.read(FLIGHTS).filter(col("source_run_id") == run_id))
    return [
        flights,
        *(
            filter_child_rows(flights, snapshot.read(t), t)
            for t in (DELAYS, PASSENGERS)
        ),
    ]


def _read_raw_tables(
    spark: SparkSession, data_dir: str, run_id: str | None
) -> Sequence[DataFrame]:
    """Read manifests and envelopes, pruning the lake scan to one run if ``run_id`` is given."""
    if run_id is None:
        return read_runs(spark, data_dir)
    snapshot = Store(spark, data_dir).snapshot()
    manifest = read_manifests(snapshot).filter(col("run_id") == run_id)
    return manifest, read_lake_for_runs(snapshot, manifest)[0]


def flight_board(
    spark: SparkSession, data_dir: str, run_id: str | None = None
) -> DataFrame:
    """Return every flight with its checked-in passenger count, latest delay and board position."""
    flights, delays, passengers = _read_flight_tables(
        Store(spark, data_dir).snapshot(), run_id
    )
    board_order = ["flight_number", "flight_id"]
    ranked = with_row_number(flights, ["source_run_id"], board_order, "board_position")
    return build_board_rows(ranked, delays, passengers).select(
        *FLIGHTS.columns,
        "passenger_count",
        "delay_min",
        "delay_reason",
        "board_position",
    )


def departure_board_display(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all departures, numbered in schedule order and formatted for display."""
    flights, delays = read_tables(spark, data_dir, FLIGHTS, DELAYS)
    ranked = with_row_number(
        flights, [], ["scheduled_dep", "flight_id"], "departure_position"
    )
    return with_latest_delay(ranked, delays).select(
        "flight_id",
        "departure_position",
        "flight_number",
        "status",
        labels.run_label("source_run_id").alias("run_label"),
        labels.date_label("scheduled_dep").alias("date_label"),
        labels.format_utc_time("scheduled_dep").alias("scheduled_label"),
        labels.format_utc_time(coalesce("actual_dep", "scheduled_dep")).alias(
            "departure_label"
        ),
        labels.or_placeholder(col("gate"), "—").alias("gate_label"),
        labels.delay_label(zeroifnull("delay_min"), "min").alias("delay_label"),
        labels.or_placeholder(
            labels.underscores_to_spaces("delay_reason"), "none"
        ).alias("reason_label"),
    )


def run_kpis(
    spark: SparkSession, data_dir: str, run_id: str | None = None
) -> DataFrame:
    """Compute the KPIs for each run. A flight with no delay record counts as not delayed."""
    snapshot = Store(spark, data_dir).snapshot()
    ledger = snapshot.read(LOAD_RUNS)
    if run_id is not None:
        ledger = ledger.filter(col("run_id") == run_id)
    has_departed = col("status") == "departed"
    delay = zeroifnull("delay_min")
    flight_stats = (
        build_board_rows(*_read_flight_tables(snapshot, run_id))
        .groupBy(col("source_run_id").alias("run_id"))
        .agg(
            count("*").alias("flight_count"),
            count_if(has_departed).alias("departed_count"),
            count_if(~has_departed).alias("remaining_count"),
            avg(delay).alias("avg_delay_min"),
            count_if(delay > 0).alias("delayed_count"),
            F.sum("passenger_count").alias("passenger_count"),
        )
    )
    check_counts = (
        latest_checks(snapshot.read(QUALITY_REPORTS))
        .groupBy("run_id")
        .agg(
            count("*").alias("checks_total"), count_if("passed").alias("checks_passed")
        )
    )
    total = col("checks_total")
    passed = col("checks_passed")
    pass_percent = zeroifnull(F.round(try_divide(100 * passed, total))).cast("int")
    quality_label = (
        when(total == 0, "Awaiting validation")
        .when(passed == total, "All validations passed")
        .otherwise("Validation exceptions")
    )
    return (
        ledger.select("run_id")
        .join(flight_stats, "run_id", "left")
        .join(check_counts, "run_id", "left")
        .fillna(0)
        .withColumns({"pass_percent": pass_percent, "quality_label": quality_label})
    )


def flight_search(
    spark: SparkSession, data_dir: str, terms: Sequence[str] = DEFAULT_SEARCH_TERMS
) -> DataFrame:
    """Search flight numbers, airport codes and cities for each literal term, ignoring case.

    An unknown city is treated as an empty string.
    """
    flights, airports = read_tables(spark, data_dir, FLIGHTS, AIRPORTS)
    search_columns = ["flight_number", "origin", "dest", "origin_city", "dest_city"]
    search_text = lower(array_join(array(*search_columns), " ", null_replacement=""))
    unique_terms = lit(list(dict.fromkeys(terms))).cast("array<string>")
    matched_terms = F.filter(unique_terms, lambda term: contains("text", lower(term)))
    return (
        with_airports(flights, airports, ["city"])
        .withColumn("text", search_text)
        .select(
            explode(matched_terms).alias("search_term"), "flight_id", *search_columns
        )
    )


def flight_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each flight's chronological timeline: one labelled row per event id, valid or not."""
    fields = [
        *FLIGHT_EVENT_KEY,
        "event_at",
        "event_type",
        "gate",
        "delay_min",
        "pax_id",
    ]
    events = with_typed_fields(
        read_table(spark, data_dir, RAW_ENVELOPES), fields
    ).select(
        *FLIGHT_EVENT_KEY,
        "event_at",
        "raw_key",
        labels.event_label("event_type").alias("event_label"),
        labels.detail_label().alias("detail_label"),
    )
    keyed_events = events.dropna(subset=FLIGHT_EVENT_KEY)
    deduplicated = last_by_key(
        keyed_events, FLIGHT_EVENT_KEY, ["raw_key"], first_key=F.min("raw_key")
    )
    time_order = [isnull("event_at"), "event_at", "first_key"]
    return with_row_number(
        materialise(deduplicated), FLIGHT_KEY, time_order, "timeline_position"
    ).select(
        *FLIGHT_EVENT_KEY,
        "timeline_position",
        "event_at",
        "raw_key",
        "event_label",
        "detail_label",
    )


def record_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each stored flight to its run and the raw record that set its current state.

    Source records are selected by key and hash first; their payloads are fetched afterwards.
    """
    snapshot = Store(spark, data_dir).snapshot()
    last_events = snapshot.read(FLIGHTS).select(
        col("source_run_id").alias("run_id"),
        "flight_id",
        col("last_event_id").alias("event_id"),
    )
    records = with_typed_fields(snapshot.read(RAW_ENVELOPES), FLIGHT_EVENT_KEY).select(
        *FLIGHT_EVENT_KEY, "raw_key", sha256("payload").alias("payload_hash")
    )
    # Unlike a semi-join, an inner join is not pushed below the projection that drops the payload.
    sources = lookup_join(records, last_events.distinct(), FLIGHT_EVENT_KEY, "inner")
    selected_sources = first_by_key(
        sources, FLIGHT_EVENT_KEY, CONTENT_ORDER, source_count=count("*")
    )
    selected_sources = materialise(selected_sources)
    payloads = read_by_key_ranges(snapshot, RAW_ENVELOPES, selected_sources).select(
        "raw_key", "payload"
    )
    source_payloads = payloads.join(broadcast_if_small(selected_sources), "raw_key")

    statuses = snapshot.read(LOAD_RUNS).select(
        "run_id", col("status").alias("run_status")
    )
    events_with_status = salted_lookup_join(
        last_events, statuses, ["run_id"], "flight_id"
    )
    return events_with_status.join(source_payloads, FLIGHT_EVENT_KEY, "left").select(
        "flight_id",
        col("run_id").alias("source_run_id"),
        "run_status",
        col("event_id").alias("last_event_id"),
        zeroifnull("source_count").alias("source_count"),
        "raw_key",
        "payload",
    )


def event_browser(
    spark: SparkSession, data_dir: str, run_id: str | None = None
) -> DataFrame:
    """Return the first page of each run's unmodified raw events, up to the first missing record."""
    manifests, envelopes = _read_raw_tables(spark, data_dir, run_id)
    display_fields = [
        "event_id",
        "event_type",
        "flight_id",
        "flight_number",
        "timestamp",
        "gate",
        "pax_id",
    ]
    return (
        build_first_page(get_first_page_keys(manifests), envelopes, display_fields)
        .filter("shown")
        .select("run_id", "list_position", "raw_key", *display_fields, "truncated")
        .withColumnRenamed("timestamp", "timestamp_text")
    )


def event_distribution(
    spark: SparkSession, data_dir: str, run_id: str | None = None
) -> DataFrame:
    """Count each run's raw events by type, including duplicates and invalid events."""
    manifests, envelopes = _read_raw_tables(spark, data_dir, run_id)
    raw_events = with_raw_fields(envelopes, ["run_id", "event_type"]).select(
        "raw_key", col("run_id").alias("claimed_run_id"), "event_type"
    )
    event_type = col("event_type")
    counts = (
        join_manifest_records(manifests, raw_events)
        .filter(col("claimed_run_id") == col("run_id"))
        .groupBy("run_id")
        .agg(
            *(
                count_if(event_type == name).alias(name)
                for name in labels.DISTRIBUTION_LABELS
            )
        )
    )
    chart_rows = (
        struct(
            lit(name).alias("event_type"),
            lit(position).alias("display_order"),
            lit(label).alias("label"),
            zeroifnull(name).alias("event_count"),
        )
        for position, (name, label) in enumerate(
            labels.DISTRIBUTION_LABELS.items(), start=1
        )
    )
    return manifests.join(counts, "run_id", "left").select(
        "run_id", inline(array(*chart_rows))
    )
