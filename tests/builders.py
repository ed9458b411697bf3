"""Builders for small test datasets. All customers, files and corrupt values are synthetic."""

from __future__ import annotations

import math
import random
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from ebbwatch.operators.cleaning import to_event_log
from ebbwatch.runtime import create_local_df
from ebbwatch.schema import (
    CUSTOMER_COL,
    LABEL_COL,
    LOADED_AT_COL,
    LOG_COLUMNS,
    PROBABILITY_COL,
    SNAPSHOT_COL,
)
from ebbwatch.settings import EVENT_SETS

START = datetime(2024, 1, 1, 6)


class Event(NamedTuple):
    external_customerkey: str | None
    event_time: datetime | None
    interaction_type: str | None
    incoming_outgoing: str | None = "incoming"
    channel: str | None = "web"
    amount: float | None = None
    shop: str | None = "north"
    loaded_at: datetime = START


def at(text: str) -> datetime:
    return datetime.fromisoformat(text)


def day(offset: float) -> datetime:
    return START + timedelta(days=offset)


_TIME = pa.timestamp("us")
_TEXT = pa.string()
_REAL = pa.float64()

SCHEMAS = {
    "interactions": {
        **dict.fromkeys(LOG_COLUMNS, _TEXT),
        "event_time": _TIME,
        "amount": _REAL,
        LOADED_AT_COL: _TIME,
    },
    "raw_export": dict.fromkeys(LOG_COLUMNS, _TEXT),
    "uploads": {
        "upload_id": pa.int64(),
        "file_name": _TEXT,
        "received_at": _TIME,
        "body": _TEXT,
    },
    "saved_scores": {CUSTOMER_COL: _TEXT, PROBABILITY_COL: _REAL, SNAPSHOT_COL: _TIME},
    "holdout_scores": {
        CUSTOMER_COL: _TEXT,
        "model_name": _TEXT,
        "test_snapshot": _TIME,
        "margin": _REAL,
        PROBABILITY_COL: _REAL,
        LABEL_COL: pa.int32(),
    },
    "event_sets": {"set_name": _TEXT, "interaction_type": _TEXT},
    "model_folds": {
        "fold_id": pa.int64(),
        "model_name": _TEXT,
        **dict.fromkeys(("intercept", "sigmoid_a", "sigmoid_b"), _REAL),
    },
    "model_terms": {
        "fold_id": pa.int64(),
        "feature_pos": pa.int32(),
        "feature": _TEXT,
        **dict.fromkeys(("center", "spread", "weight"), _REAL),
    },
}


def make_arrow_table(table_name: str, rows: Iterable[Sequence]) -> pa.Table:
    schema = pa.schema(SCHEMAS[table_name])
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def make_df(
    spark: SparkSession, table_name: str, rows: Iterable[Sequence]
) -> DataFrame:
    spark_types = {_TIME: "timestamp_ntz", pa.int32(): "int", pa.int64(): "bigint"}
    schema = ", ".join(
        f"{column} {spark_types.get(t, t)}" for column, t in SCHEMAS[table_name].items()
    )
    return create_local_df(spark, rows, schema)


def make_log(spark: SparkSession, events: Iterable[Event]) -> DataFrame:
    return to_event_log(make_df(spark, "interactions", events))


def write_warehouse(data_dir: Path, tables: Mapping[str, Iterable[Sequence]]) -> str:
    for name, rows in tables.items():
        pq.write_table(make_arrow_table(name, rows), data_dir / f"{name}.parquet")
    return str(data_dir)


def write_landing_file(landing_dir: Path, events: Iterable[Event]) -> None:
    """Write the events as a new Parquet file in a stream's landing directory."""
    landing_dir.mkdir(exist_ok=True)
    file_index = len(list(landing_dir.iterdir()))
    pq.write_table(
        make_arrow_table("interactions", events),
        landing_dir / f"load-{file_index}.parquet",
    )


EDGE_CASE_KEYS = [
    "",
    "007",
    "7",
    "Ann",
    "ann",
    'a,"b"',
    "back\\slash",
    "two\nlines",
    "顧客",
    "𝔠",
    "ｗ",
]
_TYPES = ["open", "click", "order", "sessions_view", "cancel", "mail_sent", "Click", ""]
_AMOUNTS = [12.5, 80.0, 0.0, -5.0, 3e9, None, math.nan]


def make_edge_case_events(seed: int = 7, n_days: int = 270) -> list[Event]:
    """Generate events with a hot key, duplicates, late and incomplete rows, and a churn signal.

    Timestamps are on or one microsecond off a six-hour grid, so many fall on window boundaries.
    """
    rng = random.Random(seed)
    events = [Event("first", day(0), "open"), Event("last", day(n_days), "mail_sent")]
    customer_specs = [("guest", 0, n_days, 700), ("never-active", 0, 0, 0)]
    for key in [*EDGE_CASE_KEYS, *(f"c{n}" for n in range(60))]:
        first_day = rng.randrange(n_days * 2 // 3)
        last_day = rng.choice([n_days, rng.randrange(first_day, n_days)])
        customer_specs.append((key, first_day, last_day, rng.choice([1, 4, 20, 45])))
    for key, first_day, last_day, n_events in customer_specs:
        for _ in range(n_events):
            event_time = day(rng.randint(4 * first_day, 4 * last_day) / 4)
            event_time = min(
                event_time + timedelta(microseconds=rng.choice([0, 0, 0, 1, -1])),
                day(n_days),
            )
            event = Event(
                key,
                max(event_time, START),
                rng.choice(_TYPES),
                rng.choice(["incoming", "incoming", "Incoming", None]),
                rng.choice(["web", " web\t", "app", None]),
                rng.choice(_AMOUNTS),
                rng.choice(["north", "North", "\N{NO-BREAK SPACE}north", "", None]),
            )
            for _ in range(rng.choice([1, 1, 1, 1, 1, 3])):
                delay = timedelta(days=rng.choice([0, 0, 0, 0.25, 30, 75]))
                events.append(event._replace(loaded_at=event_time + delay))
    events += [
        Event("never-active", day(3), "mail_sent"),
        Event("boundless", day(100), "order", amount=math.inf),
        Event("newcomer", day(n_days - 1), "click", loaded_at=day(n_days)),
        Event("skipped-hour", at("2024-03-10 02:30"), "click"),
        Event(None, day(n_days + 50), "open"),
        Event("no-time", None, "open"),
        Event("no-type", day(-50), None),
    ]
    rng.shuffle(events)
    return events


BAD_TIMES = [
    "2023-02-29",
    "2024-06-11 24:00:00",
    "2024-06-11 10:00",
    "2024-06-11 10:00:60",
    "2024-06-11 10:00:00.1234567",
    "2024-06-11 10:00:00Z",
    "2024-6-1",
    "0000-01-01",
    "2024",
    "２０２４-06-11",
    " ",
]
BAD_AMOUNTS = [
    "12,50",
    "1d",
    "1f",
    "0x10",
    "NaN",
    "Infinity",
    "1e999",
    "1e",
    ".",
    "-",
    "1 2",
    " ",
]
GOOD_AMOUNTS = ["+12.50", "2.6e+01", "-.5", "7.", "\t3\N{IDEOGRAPHIC SPACE}", "1E-2"]

_HEADER = ",".join(LOG_COLUMNS)
_REQUIRED_HEADER = "external_customerkey,event_time,interaction_type"
UPLOADS = [
    (1, "a.csv", day(1), f"{_HEADER}\nk1,2024-01-01,open,incoming, web ,1.5,north\n"),
    (
        2,
        "a.csv",
        day(9),
        f"{_REQUIRED_HEADER}\r\nk2,2024-01-02,click\r\n\r\nk2,2024-01-02,click\r\n",
    ),
    (
        3,
        "a.csv",
        day(20),
        "external_customerkey,Event_Time,interaction_type\nk3,2024-01-03,open",
    ),
    (
        4,
        "b.csv",
        day(2),
        f'"shop",note,{_REQUIRED_HEADER}\n"x, ""y""",n,"k,4",2024-01-04T10:00:00.5,order\n',
    ),
    (5, "b.csv", day(30), f"{_REQUIRED_HEADER}\n"),
    (
        7,
        "c.csv",
        day(5),
        f"{_REQUIRED_HEADER},shop,shop\nk5,2024-01-05,open,one,two\nk6,2024-01-06,open\nk7",
    ),
    (6, "c.csv", day(5), f"{_REQUIRED_HEADER}\nloses-the-tie,2024-01-05,open"),
    (
        8,
        "C.csv",
        day(6),
        f'{_REQUIRED_HEADER}\nk8,2024-01-08,open,\n" ",2024-01-08,open\n"",2024-01-08,open',
    ),
    (9, "d.csv", day(7), None),
    (10, "e.csv", day(8), ""),
    (
        11,
        "f.csv",
        day(25),
        f"{_REQUIRED_HEADER},amount\nk\\9,junk,open,1\nk\\9,2024-01-09,open,1d\n \n,,,\n",
    ),
]


def _make_raw_export(events: Sequence[Event]) -> list[tuple]:
    def to_string(value: object) -> str | None:
        return None if value is None else str(value)

    valid_row = ["k", "2024-06-11 10:00:00", "order", "incoming", "web", "1", "north"]
    variants = {
        0: ["", " ", " ann\N{EM SPACE}", "#hash", '"', "\N{ZERO WIDTH SPACE}k"],
        1: [*BAD_TIMES, "", "2024-02-29", " 2024-06-11T10:00:00.25\n"],
        2: ["", "\t", " click "],
        4: ["", " padded ", "cr\rinside", "crlf\r\ninside", "ends in backslash\\"],
        5: [*BAD_AMOUNTS, *GOOD_AMOUNTS, ""],
    }
    rows = [tuple(map(to_string, event[:7])) for event in events]
    rows += [
        (*valid_row[:i], value, *valid_row[i + 1 :])
        for i, values in variants.items()
        for value in values
    ]
    return [*rows, (None,) * 7, LOG_COLUMNS]


def awkward_tables() -> dict[str, list[Sequence]]:
    """Generate edge-case rows for every warehouse table, keyed by table name."""
    rng = random.Random(11)
    events = make_edge_case_events()
    customers = sorted({e.external_customerkey for e in events} - {None} | {"stranger"})
    boundary_scores = [
        0.0,
        0.1,
        0.3,
        math.nextafter(0.9, 0),
        0.5,
        0.7,
        0.85,
        0.85,
        0.95,
        0.95,
        1.0,
    ]
    scores = [*boundary_scores, None, math.nan, -0.1, 1.1, math.inf]
    saved_scores = [
        (key, rng.choice(scores), day(snapshot_day))
        for snapshot_day in (60, 200, 215, 240, 255)
        for key in rng.sample(customers, len(customers) - 6)
    ]
    holdout_scores = [
        (
            key,
            model,
            day(snapshot_day),
            rng.choice([None, rng.gauss(0, 2), 1.0]),
            rng.choice(scores),
            label,
        )
        for model, snapshot_day, labels in [
            ("mixed", 90, [0, 1, 1, None]),
            ("mixed", 120, [0, 1, 2]),
            ("all-churned", 90, [1]),
            ("none-churned", 90, [0]),
        ]
        for key in customers
        for label in [rng.choice(labels)]
    ]
    holdout_scores.append(("ann", "one-row", day(90), 0.0, 0.5, 1))
    features = [
        "recency_days",
        "n_events_last_30d",
        "cnt_click_last_90d",
        "n_orders",
        "retired",
    ]
    folds = [(1, "champion"), (2, "champion"), (3, "challenger")]
    terms = [
        (fold, position, name, rng.choice([0.0, 1.0]), spread, rng.uniform(-1, 1))
        for fold, _ in folds
        for position, (name, spread) in enumerate(
            zip(features, [90.0, 0.0, 0.5, 1.0, 2.0]), start=1
        )
        if position != fold + 1
    ]
    return {
        "interactions": events,
        "raw_export": _make_raw_export(events),
        "uploads": UPLOADS,
        "saved_scores": saved_scores + saved_scores[::7],
        "holdout_scores": holdout_scores + holdout_scores[::5],
        "event_sets": [
            (name, event_type)
            for name, event_types in EVENT_SETS.items()
            for event_type in event_types
        ],
        "model_folds": [(fold, name, 0.2 * fold, -1.1, -0.2) for fold, name in folds],
        "model_terms": terms,
    }
