"""Generate small edge-case tables with frequent ties, key collisions, nulls and corrupt records.

All data, including the corrupted payloads, is synthetic. Values are drawn from small pools so
that most keys collide.
"""

import json
from datetime import UTC, timedelta, timezone
from hashlib import sha256
from random import Random

from tarmac.tables import (
    AIRPORTS,
    BROKER_RECORDS,
    CHECK_OUTCOMES,
    DELAYS,
    FLIGHTS,
    LOAD_RUNS,
    PASSENGERS,
    QUALITY_REPORTS,
    RAW_ENVELOPES,
    REJECTED_EVENTS,
    RUN_MANIFESTS,
    STAGED_ROWS,
)
from tests.support.builders import (
    BASE_TIME_MS,
    FakeProducer,
    timestamp_at,
    make_broker_record,
    delay,
    event,
    flight,
    make_ledger_entry,
    run_id,
)

RUN_IDS = [run_id(number) for number in range(160, 200)] + [
    "manual-run",
    run_id(171).upper(),
]
FLIGHT_IDS = [f"F{number}" for number in range(50)] + ['F"é\\', "F～", "F\U0001f6eb"]
AIRPORT_CODES = ["QWZ", "QWZ", "QBF", "ZQQ", "XXA", "qwz", "QBF\n", ""]
STORED_REASONS = ["", "a;;a", " a;b;", "missing_or_conflicting_schedule"]
TEST_NAMES = [
    "a::row_counts",
    "a::b::no_orphans",
    "ends::",
    "plain_name",
    "x:::y_z",
    "",
]

# Minutes from noon. Covers the session time zone's DST transition and values one microsecond apart.
MINUTE_OFFSETS = [-1500, -391, -390, -330, -60, -60 + 1 / 6e7, -30, 0, 15, 60]

MALFORMED_PAYLOADS = [
    None,
    "",
    " \t\n",
    "null",
    "17",
    '"text"',
    "[]",
    '[{"event_id": "e1"}]',
    "{}",
    ' {"ok": true, "": null, "a/b~": [1], "Gate": {"gate": 1.5}, "_unparsed": "x"}',
    '{"event_id": "e1", "flight_id": "F1", "gate": "B',
    '{"event_id": "e1", "flight_id": "F1", "gate": "\\x"}',
    '{"event_id": "e1", "flight_id": "F1", "extra": tru}',
    "not JSON 確認",
]

EDGE_CASE_FIELD_VALUES = {
    "schema_version": ["1", " 1 ", 1.0, 2, None, True],
    "run_id": [RUN_IDS[0], None, ""],
    "event_id": ["x" * 128, "x" * 129, "\U0001f6eb" * 128, " ", 7],
    "event_type": ["boarding", "Flight_Delay", " gate_change ", None],
    "flight_number": ["ZQX-other", None],
    "origin": ["QBF", "ZQQ", "qwz", "QWZ\n", "\tQWZ", " QWZ ", None],
    "timestamp": [
        "2026-02-30T08:00:00Z",
        "2026-03-08T08:00:00",
        "T10:00:00Z",
        1772000000,
    ],
    "scheduled_dep": [
        "2026-03-08T17:30:00+05:30",
        "2026-03-08T12:00Z",
        "2026-03-09T12:00:00Z",
    ],
    "actual_dep": ["2026-03-08T24:00:00Z", "2026-03-08T12:00:00+0000", None],
    "delay_min": [0, "007", 1440, 1441, -1, 2.5, "+5", "5\n", "٣", 99999999999, None],
    "reason": ["late_crew", "", "Météo"],
    "gate": ["B7", "b7", "", None],
    "pax_id": ["p" * 200, "p" * 201, "ends-", None],
}


def generate_edge_case_tables(seed: int) -> dict:
    rng, producer = Random(seed), FakeProducer()
    for run in RUN_IDS:
        _send_run(rng, producer, run)
    tables = producer.tables
    _inject_delivery_faults(rng, tables)
    _populate_warehouse(rng, tables)
    tables[STAGED_ROWS] = [
        row for n in range(60) for row in _generate_staged_batch(rng, n, tables)
    ]
    tables[QUALITY_REPORTS], tables[CHECK_OUTCOMES] = _generate_check_results(rng)
    tables[AIRPORTS] = [
        {"code": code, "airport_name": city, "city": city, "lon": 1.5, "lat": -2.25}
        for code, city in [("QWZ", "Ískaport"), ("QBF", "Bélow q.z"), ("NNN", "Unused")]
    ]
    return tables


def _maybe_edge_case(rng: Random, default, *edge_cases, chance: float = 0.05):
    return rng.choice(edge_cases) if rng.random() < chance else default


def _generate_events(rng: Random, run: str):
    for flight_id in rng.sample(FLIGHT_IDS, rng.randint(1, 2)):
        event_types = [
            "flight_delay",
            "gate_change",
            "flight_departed",
            *["passenger_checkin"] * 3,
        ]
        schedules = ["flight_scheduled"] * _maybe_edge_case(rng, 1, 0, 2, chance=0.3)
        for event_type in schedules + rng.choices(event_types, k=rng.randint(1, 9)):
            minutes = rng.choice(MINUTE_OFFSETS)
            fields = event(event_type, flight_id, minutes, run_id=run)
            fields["event_id"] = rng.choice("e～\U0001f6eb") + str(rng.randrange(6))
            tz = timezone(timedelta(minutes=rng.choice([0, -480, 345])))
            fields["timestamp"] = timestamp_at(minutes).astimezone(tz).isoformat()
            default_pax_id = f"{flight_id}-P{rng.randrange(3)}"
            fields["pax_id"] = _maybe_edge_case(
                rng, default_pax_id, "shared-1", "shared2", chance=0.15
            )
            if rng.random() < 0.25:
                name = rng.choice(list(EDGE_CASE_FIELD_VALUES))
                fields[name] = rng.choice(EDGE_CASE_FIELD_VALUES[name])
            yield fields
            if rng.random() < 0.2:
                resent_event_id = _maybe_edge_case(
                    rng, fields["event_id"], "e1", chance=0.5
                )
                yield {**fields, "event_id": resent_event_id}


def _send_run(rng: Random, producer: FakeProducer, run: str) -> None:
    payloads = [
        json.dumps(e, ensure_ascii=rng.random() < 0.5)
        for e in _generate_events(rng, run)
    ]
    payloads += rng.sample(MALFORMED_PAYLOADS, rng.randint(0, 3))
    rng.shuffle(payloads)
    keys = [
        producer.send(
            payload,
            landed=rng.random() > 0.005,
            topic=_maybe_edge_case(rng, "flight-events", "007", "a=b c", ""),
            partition_no=rng.randrange(2),
            timestamp_ms=_maybe_edge_case(
                rng,
                BASE_TIME_MS,
                -1,
                0,
                BASE_TIME_MS + 600_000,
                BASE_TIME_MS + 43_200_000,
            ),
        )
        for payload in payloads
    ]
    if run in RUN_IDS[-8:-4]:
        return
    key_overrides = dict(
        zip(RUN_IDS[1:], [[], keys * 200, [*keys, None], [*keys, "x'${y}"]])
    )
    keys = key_overrides.get(run, keys)
    if run == RUN_IDS[5]:
        keys.append(producer.tables[RAW_ENVELOPES][0]["raw_key"])
    producer.close(
        run,
        keys,
        created_at=timestamp_at(rng.randrange(12)).isoformat(),
        producer_count=_maybe_edge_case(rng, len(keys), 1),
        expected_flights=rng.randint(1, 2),
        expected_delays=rng.randint(0, 1),
    )


def _inject_delivery_faults(rng: Random, tables: dict) -> None:
    records, envelopes = tables[BROKER_RECORDS], tables[RAW_ENVELOPES]
    for envelope in rng.sample(envelopes, 6):
        payload = _maybe_edge_case(rng, envelope["payload"], None, "other", chance=0.5)
        envelopes.append(
            {**envelope, "raw_key": f"a/{envelope['raw_key']}", "payload": payload}
        )
    envelopes.append(
        {**envelopes[0], "raw_key": "x'${y}", "offset_no": 2**40, "ingested_at": "soon"}
    )
    envelopes.append({**envelopes[0], "raw_key": "elsewhere", "topic": "only-landed"})
    for record, encoded in zip(records[40:], ["//4=", "//4", None]):
        record["message_value"] = b"\xff\xfe"
        for envelope in envelopes:
            if envelope["offset_no"] == record["offset_no"]:
                envelope.update(payload=None, payload_base64=encoded)
    records[50]["message_value"] = b"changed"
    records[:] = [record for record in records[20:] if rng.random() > 0.02]
    records += [
        make_broker_record(9000, b"\xed\xa0\x80" * 40),
        make_broker_record(63, b"", topic="only-sent"),
    ]
    records += rng.choices(records, k=30)


def _generate_edge_case_flight(
    rng: Random, flight_id: str, run: str, chance: float
) -> dict:
    scheduled_dep = timestamp_at(
        _maybe_edge_case(rng, 0, *MINUTE_OFFSETS, chance=4 * chance)
    )
    actual_dep = rng.choice(
        [None, scheduled_dep + timedelta(minutes=rng.choice(MINUTE_OFFSETS))]
    )
    default_status = "departed" if actual_dep else "delayed"
    return flight(
        flight_id,
        run,
        flight_number=_maybe_edge_case(
            rng, f"ZQX-{flight_id}", "ZQX9", "ZQX10", chance=0.4
        ),
        flight_date=scheduled_dep.astimezone(UTC).date()
        + timedelta(_maybe_edge_case(rng, 0, 1, chance=chance)),
        origin=_maybe_edge_case(rng, "QWZ", *AIRPORT_CODES, chance=2 * chance),
        dest=_maybe_edge_case(rng, "QBF", *AIRPORT_CODES, chance=2 * chance),
        scheduled_dep=scheduled_dep,
        actual_dep=actual_dep,
        status=_maybe_edge_case(rng, default_status, "departed", "Gone", chance=chance),
        gate=rng.choice(["B1", "B12", "B", "B1\n", "A1", "", None]),
        last_event_at=timestamp_at(rng.choice([-60, 0])),
        last_event_id=rng.choice("e～\U0001f6eb") + "1",
    )


def _populate_warehouse(rng: Random, tables: dict) -> None:
    malformed_manifests = [
        "",
        "[]",
        '{"expected_flights": "1", "raw_keys": 5}',
        '{"raw_keys": [tru], "expected_flights": 1}',
    ]
    for manifest in tables[RUN_MANIFESTS][:25]:
        producer_count = manifest["producer_count"]
        tables[LOAD_RUNS].append(
            make_ledger_entry(
                manifest["run_id"],
                created_at=timestamp_at(
                    10 if producer_count > 100 else rng.randrange(5)
                ),
                transformed_at=rng.choice([None, timestamp_at(5), timestamp_at(6)]),
                status=rng.choice(
                    ["completed", "completed", "pending", "failed", "Completed"]
                ),
                manifest=_maybe_edge_case(
                    rng, json.dumps(manifest), *malformed_manifests, chance=0.3
                ),
                producer_count=producer_count,
                raw_count=_maybe_edge_case(rng, producer_count, 0, chance=0.2),
                valid_count=_maybe_edge_case(rng, producer_count, -1, chance=0.2),
            )
        )
        for key in manifest["raw_keys"][:2]:
            tables[REJECTED_EVENTS].append(
                {
                    "rejection_id": sha256(
                        f"{manifest['run_id']}{key}".encode()
                    ).hexdigest(),
                    "run_id": _maybe_edge_case(rng, manifest["run_id"], "gone"),
                    "raw_key": key,
                    "reason": rng.choice(STORED_REASONS),
                    "payload": rng.choice(MALFORMED_PAYLOADS),
                    "rejected_at": timestamp_at(rng.randrange(3)),
                }
            )

    payloads = [envelope["payload"] or "" for envelope in tables[RAW_ENVELOPES]]
    for flight_id in FLIGHT_IDS[::3] + [f"old{number}" for number in range(40)]:
        candidate_runs = [
            run
            for run in RUN_IDS
            if any(run in p and f'"{flight_id}"' in p for p in payloads)
        ]
        source_run_id = rng.choice(candidate_runs or [*RUN_IDS[:3], "gone"])
        tables[FLIGHTS].append(
            _generate_edge_case_flight(rng, flight_id, source_run_id, chance=0.15)
        )
    for flight_id in [row["flight_id"] for row in tables[FLIGHTS]] + ["no-flight"]:
        for minutes in rng.sample(MINUTE_OFFSETS, rng.randint(0, 4)):
            delay_min = rng.choice([0, 5, 20, 1440, 1441, -3, 2**31 - 1])
            reason = rng.choice(["late_crew", "Late_Crew", ""])
            delay_row = delay(flight_id, minutes, delay_min=delay_min, reason=reason)
            tables[DELAYS].append(delay_row)
        for number in range(150 if flight_id == "old1" else rng.randint(0, 2)):
            booking = {"pax_id": f"{flight_id}-P{number}", "flight_id": flight_id}
            tables[PASSENGERS].append(
                {**booking, "checkin_time": timestamp_at(rng.choice(MINUTE_OFFSETS))}
            )


def _generate_staged_batch(rng: Random, stage_id: int, tables: dict):
    existing_flight = rng.choice(tables[FLIGHTS])
    number = rng.randrange(14)
    new_ids = (
        f"new{number}",
        _maybe_edge_case(rng, RUN_IDS[number % 2], RUN_IDS[2], "gone", chance=0.15),
    )
    flight_id, run = rng.choice(
        [
            new_ids,
            new_ids,
            (existing_flight["flight_id"], existing_flight["source_run_id"]),
        ]
    )
    parent_id = _maybe_edge_case(rng, flight_id, "new1", "old1")
    rejection = rng.choice(tables[REJECTED_EVENTS])
    row_factories = {
        "flight": lambda: _generate_edge_case_flight(rng, flight_id, run, chance=0.02),
        "delay": lambda: {
            **delay(
                parent_id,
                rng.choice(MINUTE_OFFSETS[3:6]),
                delay_min=rng.randint(-1, 30),
            ),
            **_maybe_edge_case(
                rng, {}, {"delay_id": "d"}, tables[DELAYS][0], chance=0.2
            ),
        },
        "passenger": lambda: {
            "pax_id": _maybe_edge_case(
                rng, f"{parent_id}-P0", "shared", "old1-P1", chance=0.15
            ),
            "flight_id": parent_id,
            "checkin_time": timestamp_at(rng.choice(MINUTE_OFFSETS)),
        },
        "rejection": lambda: {
            "rejection_id": rng.choice(
                [rejection["rejection_id"], f"r{rng.randrange(9)}"]
            ),
            "run_id": rng.choice([rejection["run_id"], RUN_IDS[0], RUN_IDS[0]]),
            "raw_key": _maybe_edge_case(
                rng, f"k{rng.randrange(9)}", rejection["raw_key"], chance=0.2
            ),
            "reason": rng.choice("abc"),
            "payload": rng.choice([None, "p"]),
        },
    }
    row_types = [
        row_type
        for row_type in row_factories
        if rng.random() < (0.95 if row_type == "flight" else 0.6)
    ]
    for row_type in row_types + _maybe_edge_case(
        rng, [], row_types[:1], row_types[-1:], chance=0.1
    ):
        row = row_factories[row_type]()
        if rng.random() < 0.04:
            row[rng.choice(list(row))] = None
        for _copy in range(rng.randint(1, 2)):
            yield {
                "stage_id": stage_id,
                "staged_at": timestamp_at(rng.randrange(9)),
                row_type: row,
            }
    if stage_id % 30 == 0:
        yield {"stage_id": 1000 + stage_id, "staged_at": timestamp_at(0)}


def _generate_check_results(rng: Random) -> tuple[list[dict], list[dict]]:
    keys = [
        {"validation_id": f"v{validation}", "run_id": run, "test_name": name}
        for validation in range(12)
        for run in [*RUN_IDS[:5], "gone"]
        for name in TEST_NAMES
    ]
    reports = [
        {
            **key,
            "report_id": 7 * number - 100,
            "passed": rng.random() < 0.6,
            "details": "stored",
            "checked_at": timestamp_at(rng.randrange(4)),
        }
        for number, key in enumerate(rng.sample(keys, 200))
    ]
    outcomes = [
        {
            **key,
            "outcome_id": number,
            "run_id": _maybe_edge_case(rng, key["run_id"], None),
            "phase": rng.choice(["call", "call", "setup", "teardown", "Call"]),
            "outcome": rng.choice(["passed", "failed", "skipped"]),
            "failure_text": rng.choice([None, "no", "\U0001f6eb" * 8001]),
            "reported_at": timestamp_at(rng.randrange(4)),
        }
        for number, key in enumerate(rng.choices(keys[:90], k=200))
    ]
    return reports, outcomes + outcomes[:10]
