"""Generate small tables of edge cases: nulls, NaN, ties, boundary values, duplicates and malformed text.

All data is synthetic and deliberately corrupted for testing.
"""

import json
from datetime import UTC, datetime, timedelta
from pathlib import Path
from random import Random

from fraudlens.functions.transactions import TYPES
from fraudlens.operators.alerts import (
    CPU_USAGE_METRIC,
    REPLICAS_METRIC,
    RESOURCE_REQUEST_METRIC,
)
from fraudlens.schemas import WIRE_TRANSACTION
from tests.support import CSV_HEADER, INF, NAN, as_json, write_table

EDGE_CASE_VALUES = {
    int: [None, -1, 0, 2, 2**31 - 1],
    float: [None, NAN, -5.0, 0.0, 0.01, 999.99, 1000.0, 200_000.0, 1e12],
    str: [
        None,
        "",
        "  ",
        " PAYMENT ",
        "payment",
        "\tDEBIT",
        "CASH_IN",
        "M7",
        " M7",
        "m7",
        "ПЛАТЁЖ",
        "😀",
        "ﬁ",
    ],
}
EDGE_CASE_JSON_VALUES = [
    None,
    "12",
    "1e3",
    " 12",
    "twelve",
    "",
    True,
    7.0,
    7.5,
    -3,
    [1],
    {"a": 1},
    NAN,
    "NaN",
    2**40,
]
MALFORMED_JSON = [
    None,
    "",
    "null",
    "7",
    '"text"',
    "[]",
    '[{"amount": 1}]',
    '{"amount": 5, "step"',
    "{'amount': 5}",
    "{}",
]


def write_edge_case_tables(output_dir: Path) -> str:
    """Write edge-case data for every platform table and return the output directory."""
    rng = Random(7)
    versions = _generate_model_versions(rng)
    tables = {
        "transactions": _generate_transactions(rng, 500)
        + [(5, "DEBIT", INF, "M1", 1.0, INF, "C1", -INF, INF, 1, 0)],
        "raw_files": _generate_raw_files(rng),
        "txn_messages": _generate_messages(rng),
        "scoring_requests": _generate_requests(rng),
        "labelled_payments": _generate_payments(rng),
        "driver_hourly_stats": _generate_feature_history(
            rng, [0.5, 0.75, NAN, None], [0.25, 1.0, None], [0, 9, None]
        ),
        "driver_trip_stats": _generate_feature_history(
            rng, [0, 2, None], [8.0, NAN], [100.0, 101.0, None], [4.5, 4.25, NAN, None]
        ),
        "driver_lookups": _generate_lookups(rng),
        "model_versions": versions,
        "model_predictions": _generate_predictions(
            rng, [row[0] for row in versions] + [999]
        ),
        "stream_progress": _generate_stream_progress(rng),
        "metric_samples": _generate_metric_samples(rng),
    }
    for name, rows in tables.items():
        rng.shuffle(rows)
        write_table(output_dir, name, rows)
    return str(output_dir)


def _add_duplicates(rng: Random, rows: list) -> list:
    """Duplicate 10% of the rows, and add skew by repeating the first row to about a third of the table."""
    return rows + rng.sample(rows, len(rows) // 10) + rows[:1] * (len(rows) // 2)


def _generate_transactions(rng: Random, count: int) -> list[tuple]:
    rows = []
    for row_index in range(count):
        txn_type = rng.choice(TYPES)
        amount = rng.choice([10.0, 9.99, 200_000.0, 250_000.5])
        new_balance = (
            300_000.0
            + (amount if txn_type == "CASH_IN" else -amount)
            + rng.choice([0, 0, 0, 0, 0.01, 0.02])
        )
        step = rng.choice([1, 2, 24, 25, 49, 50, 98, 147, 720, 721])
        sender = f"C{rng.randrange(9)}"
        receiver = rng.choice(["M1", "M1", f"C{rng.randrange(20)}"])
        row = [
            step,
            txn_type,
            amount,
            sender,
            300_000.0,
            new_balance,
            receiver,
            0.0,
            rng.choice([0.0, amount]),
        ]
        row += [int(rng.random() < 0.2), int(rng.random() < 0.1)]
        for col_index in rng.sample(
            range(len(row)), rng.choice([0, 0, 1, 2]) if row_index else 0
        ):
            row[col_index] = rng.choice(EDGE_CASE_VALUES[type(row[col_index])])
        rows.append(tuple(row))
    return _add_duplicates(rng, rows)


def _generate_raw_files(rng: Random) -> list[tuple]:
    bad_lines = [
        "",
        "   ",
        "3,DEBIT",
        CSV_HEADER,
        '17.0,"A,B",1e2,"",x,.5,"M""1",12d,+3,99999999999,1,extra',
        ",,,",
    ]
    names = [
        "2024-03-05.txt",
        "2024-02-30.txt",
        "2024-03-05 (1).txt",
        "_hidden.txt",
        "50%+x*[é].txt",
        "a=b~c.txt",
    ]
    files = [
        ("source/empty.txt", datetime(2024, 3, 1), ""),
        ("elsewhere/a.txt", datetime(2024, 3, 1), "x\n1"),
    ]
    for path in (
        f"{folder}{name}"
        for folder in ("", "raw/branch 1/", "raw/.old/")
        for name in names
    ):
        lines = [
            ",".join(map(_format_csv_field, row))
            for row in _generate_transactions(rng, 12)
        ] + rng.sample(bad_lines, 3)
        rng.shuffle(lines)
        header = rng.choice([CSV_HEADER, "\ufeff" + CSV_HEADER, "\n \nstp,typ"])
        content = rng.choice(["\n", "\r\n"]).join([header, *lines])
        uploaded_at = datetime(2024, 3, rng.choice([10, 11, 20, 21]))
        files.append((f"source/{path}", uploaded_at, content))
        mirror_file = rng.choice(
            [
                (path, content),
                (path, content.replace("1", "2")),
                (path, ""),
                (path + "~", "é"),
            ]
        )
        files.append((f"mirror/{mirror_file[0]}", uploaded_at, mirror_file[1]))
    return files


def _format_csv_field(value) -> str:
    return "" if value is None else "NaN" if value != value else str(value)


def _generate_json_bodies(rng: Random, count: int, **extra_fields) -> list[str | None]:
    bodies = []
    for row in _generate_transactions(rng, count):
        corrupted = rng.sample(WIRE_TRANSACTION.fieldNames(), rng.choice([0, 0, 1, 2]))
        numeric = {
            name: rng.choice(EDGE_CASE_JSON_VALUES)
            for name in corrupted
            if not name.startswith(("type", "name"))
        }
        text = {
            name: rng.choice([None, 7, True, [1]])
            for name in corrupted
            if name not in numeric
        }
        bodies.append(
            as_json(
                row,
                **numeric,
                **text,
                **{name: rng.choice(values) for name, values in extra_fields.items()},
            )
        )
    return bodies + MALFORMED_JSON


def _generate_messages(rng: Random) -> list[tuple]:
    midnight = datetime(2024, 3, 31)
    epoch = midnight.replace(tzinfo=UTC).timestamp()
    bodies = _generate_json_bodies(
        rng,
        200,
        _event_ts=[epoch, epoch - 0.25, epoch - 7200, epoch * 1000, -1.0, 0, NAN, None],
    )
    arrival_times = [
        midnight + timedelta(microseconds=offset) for offset in (-1, 0, 90_000_000)
    ]
    return [
        (index, index % 3, rng.choice(arrival_times), body)
        for index, body in enumerate(bodies)
    ]


def _generate_requests(rng: Random) -> list[tuple]:
    feature_requests = [
        ("features", json.dumps({"features": [50.0, 3, value]}))
        for value in EDGE_CASE_JSON_VALUES
    ]
    requests = (
        [("transaction", body) for body in _generate_json_bodies(rng, 150)]
        + feature_requests
        + [("Transaction", "{}")]
    )
    timestamps = [
        datetime(2024, 3, 31) + timedelta(seconds=offset)
        for offset in (-5, -0.000001, 0, 4.999999, 5, 61)
    ]
    outcomes = ["ok", "ok", "fail", "dropped", "OK", None]
    rows = [
        (n, rng.randrange(4), rng.choice(timestamps), *req, rng.choice(outcomes))
        for n, req in enumerate(requests)
    ]
    return _add_duplicates(rng, rows)


def _generate_payments(rng: Random) -> list[tuple]:
    choices = [
        [0.0, 12.5, 80.0, -3.0, 1e7, NAN, None],
        [0, 6, 7, 23, None],
        [0.1, 0.9, NAN, None],
        [0, 0, 0, 1, 2, None],
    ]
    return [(3 * index - 50, *map(rng.choice, choices)) for index in range(300)]


def _generate_feature_history(rng: Random, *feature_choices: list) -> list[tuple]:
    rows = {}
    for _ in range(250):
        driver_id = rng.choice([1, rng.randrange(40)])
        event_ts = datetime(2024, 3, 1) + timedelta(hours=12 * rng.randrange(30))
        created_ts = event_ts + timedelta(hours=rng.choice([-1, 0, 0, 1, 80]))
        rows[driver_id, event_ts, created_ts] = (
            driver_id,
            event_ts,
            created_ts,
            *map(rng.choice, feature_choices),
        )
    return _add_duplicates(rng, list(rows.values()))


def _generate_lookups(rng: Random) -> list[tuple]:
    def generate_timestamp() -> datetime:
        return datetime(2024, 2, 29) + timedelta(
            hours=12 * rng.randrange(50), microseconds=rng.choice([-1, 0, 0, 1])
        )

    rows = [
        (rng.choice([1, rng.randrange(45)]), generate_timestamp()) for _ in range(300)
    ]
    return _add_duplicates(rng, rows) + [
        (None, generate_timestamp()),
        (1, None),
        (None, None),
    ]


def _generate_model_versions(rng: Random) -> list[tuple]:
    def generate_entries(values: list) -> list | None:
        entries = [
            {"name": rng.choice(["recall", "recall", "Recall", None]), "value": value}
            for value in values
        ]
        return rng.choice(
            [None, [], [None, *entries], *(rng.sample(entries, 3) for _ in range(5))]
        )

    model_names = (
        ["hot"] * 12
        + [name for name in ("a", "A", "a ", "é", "") for _ in range(4)]
        + ["single"]
    )
    return [
        (
            run_id,
            name,
            run_id + 1,
            rng.choice(
                ["None", "None", "Production", "Production", "Archived", "production"]
            ),
            datetime(2024, 3, rng.choice([11, 12, 13])),
            generate_entries(["50", "", None]),
            generate_entries([0.0, 0.5, 0.5, 0.75, -1.0, NAN, None]),
        )
        for run_id, name in enumerate(model_names)
    ]


def _generate_predictions(rng: Random, run_ids: list[int]) -> list[tuple]:
    rows = []
    for run_id in run_ids:
        labels = rng.choice([[0], [1], *[[0, 0, 1, 1, 2, None]] * 4])
        for example_id in rng.sample(range(40), rng.choice([0, 3, 30, 30, 30])):
            invalid_score = rng.choice([None, NAN, -1.0, 1.5])
            score = rng.choice(
                [rng.random(), rng.random(), 0.0, 0.5, 0.75, 1.0, invalid_score]
            )
            scored_at = datetime(2024, 3, 24) - timedelta(microseconds=rng.randrange(2))
            rows.append((example_id, run_id, scored_at, rng.choice(labels), score))
    return _add_duplicates(rng, rows)


def _generate_stream_progress(rng: Random) -> list[tuple]:
    rows = []
    for stream_id in range(12):
        load = rng.choice([50, 100, 400, None])
        rates = rng.choice([[0.0], *[[0.0, 64.0, 128.0, NAN, INF, None]] * 3])
        for poll in range(rng.randrange(1, 12)):
            poll_fields = (
                stream_id,
                rng.choice([load, None]),
                datetime(2024, 3, 1, second=5 * poll),
                poll // 2,
            )
            rows.append(
                (
                    *poll_fields,
                    rng.choice([32.0, 64.0, None]),
                    rng.choice(rates),
                    1.0,
                    rng.choice([5, None]),
                )
            )
    return _add_duplicates(rng, rows)


def _generate_metric_samples(rng: Random) -> list[tuple]:
    """Generate 40 minutes of metrics around midnight, with counter resets, outages and samples on interval boundaries."""
    rows = []
    for cluster, scrape_interval in (("east", 15), ("west", 30), ("slow", 100)):
        times = [
            datetime(2024, 3, 30, 23, 40) + timedelta(seconds=offset)
            for offset in range(0, 2400, scrape_interval)
        ]
        for ts in times:
            replicas = 6.0 if rng.random() < 0.97 else rng.choice([5.0, 7.0, NAN])
            rows.append(
                (
                    REPLICAS_METRIC,
                    cluster,
                    "fraud",
                    "fraud-api",
                    None,
                    None,
                    None,
                    ts,
                    replicas,
                )
            )
        for pod in ("fraud-api-1", "fraud-api-2", "not-fraud-api-1", None):
            cpu_seconds, labels, outage_start = (
                0.0,
                (cluster, "fraud", None, pod, "fraud-api"),
                rng.choice(times),
            )
            for ts in (
                ts
                for ts in times
                if not outage_start <= ts < outage_start + timedelta(minutes=3)
            ):
                cpu_seconds = scrape_interval * rng.uniform(0.38, 0.6) + (
                    cpu_seconds if rng.random() < 0.95 else 0.0
                )
                jittered_ts = ts + timedelta(microseconds=rng.choice([-1, 0, 0, 1]))
                rows.append(
                    (
                        CPU_USAGE_METRIC,
                        *labels,
                        None,
                        jittered_ts,
                        rng.choice([*[cpu_seconds] * 30, NAN, None]),
                    )
                )
                requested = 0.5 if rng.random() < 0.9 else rng.choice([0.0, 1.0, NAN])
                if rng.random() < 0.4:
                    rows.append(
                        (
                            RESOURCE_REQUEST_METRIC,
                            *labels,
                            rng.choice(["cpu", "memory"]),
                            ts,
                            requested,
                        )
                    )
    return _add_duplicates(rng, rows)
