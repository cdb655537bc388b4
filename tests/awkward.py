"""Small synthetic input tables covering ties, boundary values, duplicates and malformed data."""

from __future__ import annotations

import math
import random
from datetime import UTC, date, datetime
from decimal import Decimal
from pathlib import Path

from tests.building import (
    BUCKET,
    HEADER,
    make_audit_record,
    make_csv_content,
    make_csv_line,
    make_load_event,
    make_timestamp,
    make_transaction,
    sha256,
    make_upload,
)

SECONDS_PER_DAY = 86_400
_BOUNDARY_AMOUNTS = [
    0.0,
    0.004,
    1.0,
    1.0,
    1.0,
    9.994,
    9.995,
    10.0,
    49.99,
    50.0,
    100.0,
    500.0,
    500.01,
]


def _make_dense_batch(
    rng: random.Random, batch: str, size: int, load_hours: float
) -> list[dict]:
    """Build low-cardinality transactions clustered around hour, day and time block boundaries."""
    base_times = [
        -3_700,
        -5,
        3_350,
        5 * 3_600 - 20,
        9 * 3_600 - 200,
        18 * 3_600 - 9,
        57 * SECONDS_PER_DAY + 7_100,
    ]
    return [
        make_transaction(
            rng.choice(base_times)
            + rng.choice([0, 1, 10, 11, 21, 300, 301, 601])
            + rng.choice([0, 0.9]),
            rng.choice(_BOUNDARY_AMOUNTS),
            batch,
            label=int(rng.random() < 0.2),
            loaded=load_hours + rng.choice([0, 30]),
            v1=rng.choice([0.0, 1.5]),
            v28=rng.choice([0.0, 0.000512, -2.5e-7, 1e7, 12_345_678.9]),
        )
        for _ in range(size)
    ]


def make_bronze_rows() -> list[dict]:
    rng = random.Random(7)
    dense_batches = [
        ("big", 500, 0),
        ("mid", 90, 510),
        ("é", 60, 900),
        ("Z", 40, 1_000),
    ]
    rows = [row for batch in dense_batches for row in _make_dense_batch(rng, *batch)]
    rows += [make_transaction(40_000.5, 1.0, "big", v20=float(n)) for n in range(120)]
    rows += [make_transaction(41_000, 7.0, "big")] * 80
    rows += [
        make_transaction(45_000, 9_000.0, "big"),
        make_transaction(45_001, 9.9e12, "mid"),
    ]
    rows += [make_transaction(50_000, 5.0, "big", v2=zero) for zero in (0.0, -0.0)]
    extremes = [2e23, -2.82879384806159e17, 2.0**-44, 1e10, 1.5e-120]
    rows += [
        make_transaction(55_000, 5.0, "unfinished", v9=extreme) for extreme in extremes
    ]
    rows += [
        make_transaction(60_000 + 300 * n, 33.0, rng.choice(["big", "mid"]))
        for n in range(30)
    ]

    invalid_values = [None, math.nan, math.inf, -math.inf]
    rows += [make_transaction(1, 1.0, "big", v7=value) for value in invalid_values]
    rows += [
        make_transaction(2, amount, "big") for amount in [*invalid_values, -0.001, 1e16]
    ]
    rows += [
        make_transaction(time, 1.0, "mid")
        for time in [*invalid_values, 1e9, -1e9, 999_999_999.9]
    ]
    rows += [
        make_transaction(3, 1.0, "hopeless", label=label) for label in (None, 2, -1)
    ]

    rows += [
        make_transaction(3 * SECONDS_PER_DAY, 12.0, "single"),
        make_transaction(40 * SECONDS_PER_DAY, 12.0, "late", loaded=1_200),
    ]
    rows += [make_transaction(n * 100, 0.1, "flat") for n in range(7)]
    rows += [make_transaction(n, 5.0, "unfinished") for n in range(5)]
    rows += [
        make_transaction(8, 8.0, "big", source_s3_uri=f"{BUCKET}/elsewhere/big.csv")
    ]
    rows += [
        make_transaction(n, 2.0 + n, "big", source_file="twin.csv") for n in range(4)
    ]
    rows += [
        make_transaction(9 * SECONDS_PER_DAY + n + step, 77.0, f"chain{n:02d}")
        for n in range(12)
        for step in (0, 1)
    ]
    rows += [
        make_transaction(10 * SECONDS_PER_DAY, 600.0, f"star{n}") for n in range(6)
    ]
    rows += [make_transaction(n, 3.0, "half", batch_id="s3_half") for n in range(2)]
    rng.shuffle(rows)
    return rows


def _make_valid_csv(day: int) -> str:
    return make_csv_content(
        make_csv_line(day * SECONDS_PER_DAY, 5),
        make_csv_line(day * SECONDS_PER_DAY + 3, 5),
        make_csv_line(7, 800, 1),
    )


def landing_files() -> list[dict]:
    raw_amounts = [
        "NaN",
        "Infinity",
        "1e999",
        "1d",
        "0x1p3",
        '"1,204.50"',
        "٣",
        "\t1",
        "",
        "--",
        "1 2",
    ]
    raw_amounts += [
        " 2.5 ",
        '"3.5"',
        '" 4.5 "',
        "+.5",
        "5.",
        "1E2",
        "1e16",
        "9.995",
        "1.50",
        "1.5",
    ]
    malformed_csv = make_csv_content(
        *[
            make_csv_line(100 + n // 2, amount)
            for n, amount in enumerate(raw_amounts, start=1)
        ],
        *[
            make_csv_line(200, 1, label)
            for label in ["1.0", "+1", "1e0", " 1 ", "2147483648", "-0", "7"]
        ],
        make_csv_line("1e9", 1),
        "",
        "   ",
        "1,2,3",
        HEADER,
        make_csv_line(300, 1) + ",surplus" * 3,
        *[make_csv_line(400, 1)] * 3,
        header="\N{BOM}\r\n  \r\n" + HEADER.lower().replace("v3,v4,", ' v3 ,"v4",'),
        end="\r\n",
    )
    file_specs = [
        ("landing/a.csv", _make_valid_csv(1)),
        ("landing/süd/a copy.csv", _make_valid_csv(1), "other-tag"),
        ("landing/a.csv", _make_valid_csv(1)),
        ("landing/a.csv", _make_valid_csv(2)),
        ("landing/damaged.csv", malformed_csv),
        (
            "landing/old mac.csv",
            make_csv_content(make_csv_line(5, 5), make_csv_line(6, 6), end="\r").rstrip(
                "\r"
            ),
        ),
        ("landing/retry.csv", ""),
        ("landing/retry.csv", _make_valid_csv(3)),
        ("landing/retry.csv", "\N{BOM} \n\n"),
        ("landing/bare.csv", HEADER),
        ("landing/short.csv", 'Time,Amount,"a ""b"", c",,x,x\n1,2\n'),
        ("landing/short again.csv", 'Time,Amount,"a ""b"", c",,x,x\n1,2\n'),
        (
            "landing/swapped.csv",
            make_csv_content("1", header=HEADER.replace("V1,V2", "V2,V1")),
        ),
        ("landing/twice.csv", make_csv_content("1", header=HEADER + ",Amount")),
        (
            "landing/invalid.csv",
            make_csv_content(make_csv_line(1, -1), make_csv_line(2, 1, 5)),
        ),
        ("landing/folder/", ""),
        ("Landing/case.csv", _make_valid_csv(4)),
        ("exports/landing/out.csv", _make_valid_csv(5)),
        ("landing/seen.csv", _make_valid_csv(6), "seen"),
        ("landing/seen.csv", _make_valid_csv(7), "unseen"),
        ("landing/by tag.csv", _make_valid_csv(8), "known"),
        ("landing/after tag.csv", _make_valid_csv(8)),
        ("landing/by content.csv", _make_valid_csv(9)),
        ("landing/sandbox.csv", _make_valid_csv(10), "sandbox"),
        ("landing/half.csv", _make_valid_csv(11), "half"),
        ("landing/big.csv", _make_valid_csv(12)),
    ]
    return [make_upload(n, *spec) for n, spec in enumerate(file_specs, start=1)] + [
        make_upload(
            90, "landing/é.csv", _make_valid_csv(13), modified_ts=make_timestamp(50)
        ),
        make_upload(
            91, "landing/z.csv", _make_valid_csv(13), modified_ts=make_timestamp(50)
        ),
        make_upload(
            92,
            "landing/early.csv",
            _make_valid_csv(14),
            modified_ts=datetime(2026, 8, 3, tzinfo=UTC),
        ),
    ]


def file_audit() -> list[dict]:
    batches = {row["batch_id"] for row in make_bronze_rows()} - {
        "unfinished",
        "s3_half",
    }
    return [
        *[make_audit_record(batch, bronze_row_count=2) for batch in sorted(batches)],
        make_audit_record("big"),
        make_audit_record("big", "DUPLICATE_CONTENT", started_ts=make_timestamp(9)),
        make_audit_record(
            "single",
            bronze_row_count=1,
            completed_ts=make_timestamp(1),
            started_ts=make_timestamp(1),
        ),
        make_audit_record("unfinished", "RUNNING"),
        make_audit_record(
            "unfinished",
            "FAILED",
            error_message="😀" * 4_100,
            started_ts=make_timestamp(1),
        ),
        make_audit_record("lost", source_etag="known", content_sha256="ff"),
        make_audit_record(
            "lost2",
            source_etag="known",
            content_sha256="aa",
            completed_ts=make_timestamp(),
        ),
        make_audit_record(
            "lost3",
            source_etag="known",
            content_sha256="bb",
            completed_ts=make_timestamp(),
        ),
        make_audit_record(
            "lost4", content_sha256=sha256(_make_valid_csv(9)), bronze_row_count=0
        ),
        make_audit_record(
            "failed", "FAILED", content_sha256=sha256(_make_valid_csv(2))
        ),
        make_audit_record(
            "sandbox",
            batch_id="s3_sandbox",
            content_sha256=sha256(_make_valid_csv(10)),
            target_table=None,
        ),
    ]


def batch_audit() -> list[dict]:
    return [
        make_audit_record("big", "RUNNING"),
        make_audit_record(
            "big", "FAILED", started_ts=make_timestamp(0.5), error_message="Worker lost"
        ),
        make_audit_record(
            "big", "FAILED", started_ts=make_timestamp(0.5), error_message="Worker lost"
        ),
        make_audit_record("big", "RUNNING", started_ts=make_timestamp(70)),
        make_audit_record("flat", silver_row_count=9, bronze_row_count=9),
        make_audit_record(
            "flat",
            silver_row_count=7,
            bronze_row_count=8,
            completed_ts=make_timestamp(),
        ),
        make_audit_record("flat", silver_row_count=None, completed_ts=make_timestamp()),
        make_audit_record("mid", silver_row_count=None),
        make_audit_record("nowhere", silver_row_count=0),
    ]


def load_events() -> list[dict]:
    statuses_by_run = {
        "quick": ["RUNNING", "SUCCESS"],
        "open": ["FAILED", "FAILED", "RUNNING"],
        "dead": ["FAILED", "FAILED", "FAILED", "RUNNING"],
        "saved": ["FAILED", "FAILED", "FAILED", "SUCCESS"],
        "stubborn": ["FAILED"] * 80,
        "big": ["SUCCESS", "RUNNING"],
    }
    run_status_pairs = [
        (run, status)
        for run, statuses in statuses_by_run.items()
        for status in statuses
    ]
    events = [
        make_load_event(
            n,
            run,
            status,
            event_ts=make_timestamp(-n),
            error_message=f"{n} " + "é" * 4_000,
        )
        for n, (run, status) in enumerate(run_status_pairs)
    ]
    uris = [
        "file:///landing/x",
        "s3:///landing/x",
        "s3://b/c/landing/x",
        "s3://b/landing/landing/\n",
    ]
    events += [
        make_load_event(1_000 + 3 * n + attempt, f"odd{n}", "FAILED", source_s3_uri=uri)
        for n, uri in enumerate(uris)
        for attempt in range(3)
    ]
    events += [event for event in events if event["run_id"] == "open"] * 2
    random.Random(7).shuffle(events)
    return events


def make_queue_filters() -> list[dict]:
    filters = [
        {},
        {"priorities": [], "time_segments": [], "search_text": "  ", "row_limit": 3},
        {
            "priorities": ["High", "High", None],
            "time_segments": ["Night", "Dusk"],
            "row_limit": 0,
        },
        {"priorities": [None]},
        {"priorities": ["HIGH"]},
        {
            "time_windows": ["Off Hours"],
            "amount_ranges": ["Very Low", "Low"],
            "row_limit": -1,
        },
        {
            "min_amount": Decimal("10.00"),
            "max_amount": Decimal("10.00"),
            "row_limit": 5_000,
        },
        {"date_from": date(2026, 8, 2), "date_to": date(2026, 8, 1)},
        {"date_to": date(2026, 7, 31), "max_amount": Decimal(0)},
        {"search_text": " TXN_A "},
        {"search_text": "txn%"},
        {"search_text": "."},
    ]
    return [{"filter_id": n} | criteria for n, criteria in enumerate(filters)]
