"""Small synthetic test tables covering the edge cases that the schemas allow.

The data is skewed towards one id, customer, bank and timestamp. Timestamps tie and fall on
boundaries, arrival order differs from sequence order, and payloads are deliberately corrupted.
"""

import json
import math
import random
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow.parquet as pq

from paysieve.records import ARRIVAL_SCHEMA, ENGLISH, SPANISH, Record, Schema
from paysieve.sources.dataset import (
    ARCHIVE_SCHEMA,
    OPENING_LEDGER_SCHEMA,
    VERDICT_SCHEMA,
)
from tests.support import create_arrow_table

START_TIME = datetime(2024, 3, 1, tzinfo=timezone.utc)
BURST_TIMES = [
    datetime(2024, 3, 1, 23, 59),
    datetime(2024, 3, 2, 23, 59),
    datetime(2024, 3, 8, 10, 59),
    datetime(2024, 3, 8, 11, 59),
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 3, 13, 9, 0),
]
TIME_STEPS_SECONDS = [
    0,
    0,
    0,
    0,
    0,
    0,
    1,
    10,
    30,
    59.999999,
    60,
    60,
    60.000001,
    70,
    120,
    600,
    720,
    3600,
]
AMOUNTS = (
    [25.0] * 6
    + [20000.0] * 8
    + [4000.0, 6000.0, 10000.0, 10000.01, 9999.995, 1.005, 0.001]
)
AMOUNTS += [0.0, -5.0, -2.675, 60000.0, None]
EXTREME_AMOUNTS = [math.nan, math.inf, -math.inf, 1e12, 1e16]
MALFORMED_TIMESTAMPS = [
    None,
    "",
    "soon",
    "2024-03-01",
    "2024-03-01 09:00:00",
    "2024-02-30T09:00:00",
]
MALFORMED_TIMESTAMPS += [
    "2000-01-01T00:00:07",
    "1969-12-31T23:58:30.5",
    "1900-01-01T00:00:00",
]
CUSTOMERS = ["Hot"] * 6 + ["Inés", "inés", " Inés", "", None, "～", "\U0001fa99"]
BANKS = ["A", "A", "A", "B", "B", "Ñ", "", None]
CLOCK_SKEW_BY_BANK = {"B": 90, "": 0.5, None: 1}
TRANSACTION_TYPES = ["Giro", "Giro", "Giro", 'Ajuste "x",\\\n', None]
STORED_STATUSES = ["Aceptada", "Rechazada", "aceptada "]
UNEXPECTED_JSON_FIELDS = [
    {"id": 42},
    {"monto": "12", "amount": "12"},
    {"x": [{}], "y": {}},
]
MALFORMED_PAYLOADS = [
    None,
    b"",
    b" \n",
    b"{}",
    b"42",
    b"[1, 2]",
    b'[{"id":"x"}]',
    b"null",
    b"ping",
]
MALFORMED_PAYLOADS += [b"\x00\xff\xfe", b'{"id":"cut', b'{"id":"x"} trailing']


def write_edge_case_tables(output_dir: Path, size: int = 900, seed: int = 7) -> None:
    generator = _EdgeCaseGenerator(random.Random(seed))
    choice = generator.random.choice
    archive = [
        {"seq": i**4 - 1000, "arrived_at": arrived_at, **transaction}
        for i, (arrived_at, transaction) in enumerate(generator.arrivals(size))
    ]
    opening_ledger = [
        {**choice(archive), "row_id": 3 * i, "status": choice(STORED_STATUSES)}
        for i in range(size // 3)
    ]
    verdicts = [
        {
            "review_id": i,
            "id": choice(archive)["id"],
            "reviewed_at": START_TIME + timedelta(days=generator.random.randrange(14)),
            "fraud": choice([0, 0, 0, 0, 1, None]),
        }
        for i in range(size // 5)
    ]
    decisions = [
        (
            row["arrived_at"],
            {**row, "status": choice([row["status"]] * 4 + [None, "RECHAZADA"])},
        )
        for row in opening_ledger[size // 20 :]
    ]
    decisions += [
        (ts, {**row, "status": "Aceptada"})
        for ts, row in generator.arrivals(size // 10)
    ]
    english_formats = [ENGLISH.transaction, ENGLISH.published]
    schema_drift_rows = _EdgeCaseGenerator(random.Random(~seed)).arrivals(size)
    topics = {
        "txn_topic_en": (generator.arrivals(size), english_formats * 8, SPANISH),
        "txn_topic_es": (generator.arrivals(size), [SPANISH.transaction] * 16, ENGLISH),
        "decision_topic": (decisions, [SPANISH.decision] * 16, ENGLISH),
        "stats_topic": (
            generator.statistics(size // 2),
            [SPANISH.statistics] * 16,
            ENGLISH,
        ),
        "txn_topic_drift": (schema_drift_rows, english_formats, SPANISH),
    }
    _write(
        output_dir / "txn_archive.parquet",
        archive + _make_late_arrival_rows(archive),
        ARCHIVE_SCHEMA,
    )
    _write(output_dir / "ledger_opening.parquet", opening_ledger, OPENING_LEDGER_SCHEMA)
    _write(output_dir / "fraud_reviews.parquet", verdicts, VERDICT_SCHEMA)
    for topic, (rows, formats, other_language) in topics.items():
        messages = generator.messages(rows, [*formats, other_language.transaction])
        _write(
            output_dir / f"{topic}.parquet",
            messages,
            {**ARRIVAL_SCHEMA, "payload": "binary"},
        )


def _make_late_arrival_rows(archive: list[dict]) -> list[dict]:
    """Return two trailing rows: the first is timestamped five minutes ahead, making the second late."""
    now = datetime(2024, 3, 14, 20)
    return [
        {
            **last_row,
            "seq": last_row["seq"] + i,
            "arrived_at": now,
            "ts_text": ts.isoformat(),
        }
        for last_row in archive[-1:]
        for i, ts in enumerate((now + timedelta(minutes=5), now), 1)
    ]


def _write(path: Path, rows: list[dict], schema: Schema) -> None:
    """Write the rows round-robin to three Parquet files, reversing each so it is out of order."""
    path.mkdir()
    for part in range(3):
        pq.write_table(
            create_arrow_table(rows[part::3][::-1], schema),
            path / f"part-{part}.parquet",
        )


class _EdgeCaseGenerator:
    def __init__(self, source: random.Random) -> None:
        self.random = source

    def arrivals(self, count: int) -> list[tuple[datetime, dict]]:
        rows = []
        for i in range(count):
            event_time = self._moment(i * len(BURST_TIMES) // count)
            if rows and self.random.random() < 0.15:
                _, transaction = self.random.choice(rows[-40:])
            else:
                transaction = self._transaction(event_time)
            delay = self.random.choice([0] * 12 + [1, 20, 600, 601, 7200, 3 * 86400])
            delay -= CLOCK_SKEW_BY_BANK.get(transaction["source_entity"], 0)
            rows.append((event_time + timedelta(seconds=delay), transaction))
        return rows

    def statistics(self, count: int) -> list[tuple[datetime, dict]]:
        choice, rows = self.random.choice, []
        for i in range(count):
            start = BURST_TIMES[0] + timedelta(
                minutes=i // 3 - choice([0, 0, 0, 1, 25])
            )
            start += timedelta(seconds=choice([0] * 15 + [0.5]))
            window_stats = {
                "window_start": self._text(start),
                "window_end": self._text(
                    start + timedelta(seconds=choice([60] * 15 + [61]))
                ),
                "total_transactions": choice([20] * 12 + [0, 3, None, "20"]),
                "rejected_count": choice(
                    [0, 5, 5.9, 6, 6.0, 9, 9, 9, -1, None, "7", True, math.nan]
                ),
                "total_amount": choice([100.5] * 5 + [None, math.nan, "1"]),
                "min_amount": choice([1.0] * 8 + [99.0, math.inf]),
                "max_amount": choice([50.0] * 8 + ["NaN", "-Infinity"]),
            }
            rows.append((start, window_stats))
        return rows

    def messages(
        self, rows: list[tuple[datetime, dict]], formats: list[Record]
    ) -> list[dict]:
        choice = self.random.choice
        offsets = {0: 2**33, 1: 0, 2: 5}
        messages = []
        for arrived_at, row in rows:
            partition, record_format = choice([0, 0, 0, 1, 2]), choice(formats)
            offsets[partition] += choice([1, 1, 1, 2, 40])
            body = {
                record_format.key(name): row.get(name) for name in record_format.schema
            }
            body |= choice([{}] * 25 + UNEXPECTED_JSON_FIELDS)
            payload = json.dumps(body, ensure_ascii=choice([True, False])).encode()
            if self.random.random() < 0.05:
                payload = choice(MALFORMED_PAYLOADS)
            position = {"msg_partition": partition, "msg_offset": offsets[partition]}
            messages.append({"arrived_at": arrived_at, **position, "payload": payload})
        return messages

    def _moment(self, burst_index: int) -> datetime:
        return BURST_TIMES[burst_index] + timedelta(
            seconds=self.random.choice(TIME_STEPS_SECONDS)
        )

    def _transaction(self, event_time: datetime) -> dict:
        choice = self.random.choice
        randrange = self.random.randrange
        is_long_tail = randrange(4) == 0
        ids = (
            [f"t{randrange(2000)}"] * 9
            + ["hot"] * 4
            + [None, None, choice(["", "HOT", "0"])]
        )
        return {
            "id": choice(ids),
            "ts_text": self._text(event_time),
            "customer": f"c{randrange(50)}" if is_long_tail else choice(CUSTOMERS),
            "source_entity": choice(BANKS),
            "destination_entity": f"b{randrange(4)}" if is_long_tail else choice(BANKS),
            "transaction_type": choice(TRANSACTION_TYPES),
            "amount": choice(AMOUNTS if randrange(50) else EXTREME_AMOUNTS),
        }

    def _text(self, ts: datetime) -> str | None:
        if self.random.random() < 0.07:
            return self.random.choice(MALFORMED_TIMESTAMPS)
        with_utc_offset = (ts - timedelta(hours=5)).isoformat() + "-05:00"
        return self.random.choice(
            [ts.isoformat()] * 3 + [ts.isoformat() + "Z", with_utc_offset]
        )
