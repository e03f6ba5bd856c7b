"""Screen a run's records: row validation, cross-record validation, then deduplication.

Any number of runs can be processed together; ``run_id`` is part of every key, so runs are
independent. Step order affects the result: schedule and booking conflicts are checked before
deduplication.

Each of the four cross-record steps compares a record with the minimum or maximum of its group.
Run sizes are known in advance from the manifests, which allows two strategies:

* Regular runs are shuffled once, by run, and every step is a window within that partitioning.
* A run too large for one task stays distributed. Every step is a pre-aggregation and a salted
  join, which tolerates heavy skew on a single flight, booking or event id.
"""

from collections.abc import Callable, Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    nullif,
    shiftleft,
    shiftrightunsigned,
    size,
    struct,
    when,
    xxhash64,
)

from tarmac.functions.events import is_event_type
from tarmac.functions.text import join_names_where, sha256
from tarmac.operators.joins import (
    broadcast_if_small,
    can_prefilter,
    is_broadcastable,
    lookup_join,
    prefilter,
    salted_lookup_join,
)
from tarmac.operators.keyed import aggregate_by, get_shuffle_partitions
from tarmac.operators.manifests import (
    RunSizes,
    explode_manifest_keys,
    join_manifest_records,
)
from tarmac.operators.parsing import validate_records
from tarmac.runtime.scratch import materialise, materialise_all

FLIGHT_KEY = ("run_id", "flight_id")
BOOKING_KEY = ("run_id", "pax_id")
EVENT_ID_KEY = ("run_id", "event_id")
NATURAL_KEY = ("run_id", "event_type", "flight_id", "event_at", "pax_id")

# Fields on which every event of a flight must match the flight's schedule.
SCHEDULE_FIELDS = ("origin", "dest", "scheduled_at", "flight_number")

# Tie-breakers that keep results deterministic regardless of arrival order.
EVENT_ORDER = ("event_at", "event_id", "raw_key")
CONTENT_ORDER = ("payload_hash", "raw_key")

SCHEDULE_CONFLICT = "missing_or_conflicting_schedule"
BOOKING_CONFLICT = "booking_assigned_to_multiple_flights"

# A run is large if it exceeds the average records per shuffle partition, clamped to these limits.
SMALL_RUN_THRESHOLD = 5_000
LARGE_RUN_THRESHOLD = 250_000

# Payloads decompress to many times their shuffle size, so tasks are sized by record count to keep
# sorts in memory. A screened record also holds its parsed fields and is in two sorts at once.
JOIN_RECORDS_PER_TASK = 300_000
SCREEN_RECORDS_PER_TASK = 100_000

# Adds ``lowest`` and ``highest``: a value's min and max over each record's group, ignoring nulls.
WithExtremes = Callable[[DataFrame, Sequence[str], Column], DataFrame]


def validate_manifest_records(manifests: DataFrame, envelopes: DataFrame) -> DataFrame:
    """Parse and validate each landed manifest record, listing failed row rules in ``reasons``.

    ``run_id`` comes from the manifest, and ``pax_id`` is null except on check-ins.
    """
    return _validate_listed_records(
        join_manifest_records(manifests, envelopes.select("raw_key", "payload"))
    )


def _validate_listed_records(manifest_records: DataFrame) -> DataFrame:
    return validate_records(
        manifest_records.withColumnRenamed("run_id", "listed_in"), "listed_in"
    ).select(
        col("listed_in").alias("run_id"),
        "raw_key",
        "reasons",
        "payload",
        sha256("payload").alias("payload_hash"),
        "event_id",
        "event_type",
        "flight_id",
        "event_at",
        *SCHEDULE_FIELDS,
        "delay_min",
        "reason",
        "gate",
        when(is_event_type("passenger_checkin"), col("pax_id")).alias("pax_id"),
    )


def screen_runs(
    manifests: DataFrame,
    envelopes: DataFrame,
    sizes: RunSizes | None = None,
    keep_payloads: bool = False,
) -> DataFrame:
    """Return one row per landed manifest record, with its fields and screening outcome.

    ``disposition``
        ``kept``, ``duplicate_id``, ``duplicate_natural`` or ``rejected``.
    ``rejection``
        The rejection reason; null for accepted records, including duplicates.
    ``parent_raw_key``, ``differing``
        For a schedule conflict, the key of the flight's schedule and the mismatched fields.
    ``beaten_by``
        For a duplicate, the key of the record chosen in its place.
    ``payload``
        With ``keep_payloads``, the raw payload of a rejected record; otherwise null.
    """
    sizes = sizes or RunSizes.of(manifests)
    cores = manifests.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        ceil(sizes.records / SCREEN_RECORDS_PER_TASK), min(cores, sizes.runs), 1
    )

    def validate(manifest_records: DataFrame) -> DataFrame:
        payload = when(lit(keep_payloads), col("payload"))
        return _validate_listed_records(manifest_records).withColumn("payload", payload)

    def validate_and_repartition(manifest_records: DataFrame) -> DataFrame:
        """Validate and partition by run, shuffling the payloads or their fields but never both."""
        if keep_payloads:
            return validate(manifest_records.repartition(num_partitions, "run_id"))
        return validate(manifest_records).repartition(num_partitions, "run_id")

    avg_partition_size = sizes.records // get_shuffle_partitions(manifests)
    size_limit = min(max(avg_partition_size, SMALL_RUN_THRESHOLD), LARGE_RUN_THRESHOLD)
    if sizes.largest <= size_limit:
        manifest_records = _join_manifest_payloads(manifests, envelopes, sizes.records)
        return _screen(validate_and_repartition(manifest_records), _extremes_by_window)

    # Shuffle the lake only once: large runs are either prefiltered during the scan or split off
    # after the join.
    is_large = size("raw_keys") > size_limit
    large_runs = manifests.filter(is_large)
    large_count = RunSizes.of(large_runs).records
    if can_prefilter(envelopes, large_count):
        prefiltered = prefilter(
            envelopes, explode_manifest_keys(large_runs), ["raw_key"], large_count
        )
        regular_records = _join_manifest_payloads(
            manifests.filter(~is_large), envelopes, sizes.records
        )
        large_records = _join_manifest_payloads(large_runs, prefiltered, large_count)
    else:
        manifest_records = _join_manifest_payloads(manifests, envelopes, sizes.records)
        records, large_run_ids = materialise_all(
            manifest_records, large_runs.select("run_id")
        )
        regular_records, large_records = (
            lookup_join(records, broadcast_if_small(large_run_ids), ["run_id"], how)
            for how in ("left_anti", "left_semi")
        )
    screened = _screen(validate_and_repartition(regular_records), _extremes_by_window)
    return screened.unionByName(
        _screen(materialise(validate(large_records)), _extremes_by_join)
    )


def filter_accepted(records: DataFrame) -> DataFrame:
    """Return the screened records that were not rejected, including duplicates."""
    return records.filter(isnull("rejection"))


def kept(records: DataFrame) -> DataFrame:
    """Return the screened records that remain after validation and deduplication."""
    return records.filter(col("disposition") == "kept")


def get_deduplicated_events(manifests: DataFrame, envelopes: DataFrame) -> DataFrame:
    """Return the accepted, deduplicated events of each run."""
    return kept(screen_runs(manifests, envelopes))


def run_counts(records: DataFrame) -> DataFrame:
    """Count each run's screened records, in total and by disposition."""
    disposition = col("disposition")
    return records.groupBy("run_id").agg(
        count("*").alias("raw_count"),
        count_if(disposition == "kept").alias("valid_count"),
        count_if(disposition.startswith("duplicate")).alias("duplicate_count"),
        count_if(disposition == "rejected").alias("rejected_count"),
    )


def _join_manifest_payloads(
    manifests: DataFrame, envelopes: DataFrame, record_count: int
) -> DataFrame:
    payloads = envelopes.select("raw_key", "payload")
    num_partitions = ceil(record_count / JOIN_RECORDS_PER_TASK)
    if num_partitions > get_shuffle_partitions(payloads):
        payloads = payloads.repartition(num_partitions, "raw_key")
    return join_manifest_records(manifests, payloads)


def _screen(validated: DataFrame, with_extremes: WithExtremes) -> DataFrame:
    records = validated.withColumn("rejection", nullif("reasons", lit(""))).drop(
        "reasons"
    )
    records = _reject_schedule_conflicts(records, with_extremes)
    records = _reject_booking_conflicts(records, with_extremes)
    records = records.withColumns(
        {
            "payload": when(isnotnull("rejection"), col("payload")),
            "disposition": when(isnull("rejection"), "kept").otherwise("rejected"),
            "beaten_by": lit(None).cast("string"),
        }
    )
    records = _mark_duplicates(
        records, with_extremes, EVENT_ID_KEY, "payload_hash", "duplicate_id"
    )
    return _mark_duplicates(
        records, with_extremes, NATURAL_KEY, "event_id", "duplicate_natural"
    )


def _reject_schedule_conflicts(
    records: DataFrame, with_extremes: WithExtremes
) -> DataFrame:
    """Reject records that have no schedule in their run or conflict with the earliest one."""
    is_eligible = isnull("rejection")
    earliest_schedule = col("lowest")
    schedule = struct(*EVENT_ORDER, *SCHEDULE_FIELDS)
    mismatched_fields = join_names_where(
        {name: col(name) != earliest_schedule[name] for name in SCHEDULE_FIELDS}
    )
    differing = when(earliest_schedule.isNull(), "no_schedule").otherwise(
        mismatched_fields
    )
    has_conflict = col("differing") != ""
    return (
        with_extremes(
            records,
            FLIGHT_KEY,
            when(is_eligible & is_event_type("flight_scheduled"), schedule),
        )
        .withColumn("differing", when(is_eligible, differing))
        .withColumns(
            {
                "parent_raw_key": when(has_conflict, earliest_schedule["raw_key"]),
                "rejection": when(has_conflict, SCHEDULE_CONFLICT).otherwise(
                    col("rejection")
                ),
            }
        )
        .drop("lowest", "highest")
    )


def _reject_booking_conflicts(
    records: DataFrame, with_extremes: WithExtremes
) -> DataFrame:
    """Reject all check-ins of a booking that appears on multiple flights; none takes precedence."""
    is_checkin = isnull("rejection") & isnotnull("pax_id")
    has_conflict = is_checkin & (col("lowest") != col("highest"))
    return (
        with_extremes(records, BOOKING_KEY, when(is_checkin, col("flight_id")))
        .withColumn(
            "rejection",
            when(has_conflict, BOOKING_CONFLICT).otherwise(col("rejection")),
        )
        .drop("lowest", "highest")
    )


def _mark_duplicates(
    records: DataFrame,
    with_extremes: WithExtremes,
    keys: Sequence[str],
    order_by: str,
    duplicate_label: str,
) -> DataFrame:
    """Mark all but the first kept record per key as duplicates, by ``order_by`` then ``raw_key``."""
    disposition = col("disposition")
    retained_key = col("lowest.raw_key")
    is_candidate = disposition == "kept"
    is_duplicate = is_candidate & (col("raw_key") != retained_key)
    return (
        with_extremes(records, keys, when(is_candidate, struct(order_by, "raw_key")))
        .withColumns(
            {
                "disposition": when(is_duplicate, duplicate_label).otherwise(
                    disposition
                ),
                "beaten_by": when(is_duplicate, retained_key).otherwise(
                    col("beaten_by")
                ),
            }
        )
        .drop("lowest", "highest")
    )


def _extremes_by_window(
    records: DataFrame, keys: Sequence[str], value: Column
) -> DataFrame:
    """Add group min and max with a window; records partitioned by run need a sort but no shuffle."""
    # A numeric prefix sorts much faster than the ids, and its high bits keep each run contiguous.
    run_hash = xxhash64("run_id")
    key_hash = xxhash64(*keys)
    sort_prefix = shiftleft(run_hash, 32) + shiftrightunsigned(key_hash, 32)
    window = Window.partitionBy("_sort_prefix", *keys)
    return (
        records.withColumn("_sort_prefix", sort_prefix)
        .withColumns(
            {"lowest": F.min(value).over(window), "highest": F.max(value).over(window)}
        )
        .drop("_sort_prefix")
    )


def _extremes_by_join(
    records: DataFrame, keys: Sequence[str], value: Column
) -> DataFrame:
    """Add group min and max with a salted join; single-record groups just use their own value.

    The next step reads the result twice, so it is materialised unless the join is a broadcast.
    """
    records = records.withColumn("_group", struct(*keys))
    group_stats = aggregate_by(
        records, ["_group"], lowest=F.min(value), highest=F.max(value), size=count("*")
    )
    multi_record_groups = materialise(group_stats.filter(col("size") > 1).drop("size"))
    joined = (
        salted_lookup_join(records, multi_record_groups, ["_group"], "raw_key")
        .withColumns({name: coalesce(name, value) for name in ("lowest", "highest")})
        .drop("_group")
    )
    return joined if is_broadcastable(multi_record_groups) else materialise(joined)
