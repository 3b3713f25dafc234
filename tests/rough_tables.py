"""Generate corrupted input tables with skewed keys, duplicates, nulls and malformed values, shuffled across files.

All corruption, including the malformed texts and messages, is synthetic test data.
"""

import json
import math
import random
from collections.abc import Callable, Collection, Sequence
from contextlib import suppress
from datetime import date, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from motorlake.schemas import INPUT_SCHEMAS
from tests.helpers import encode_message_body, utc, write_parquet

FILES_PER_TABLE = 3
SKEWED_DEVICE_ID = "TU-00000000"
MIDNIGHT_MS = 1_706_745_600_000

EDGE_CASE_NUMBERS = [
    "1d",
    "0x1p3",
    "1_0",
    "+.5",
    "5.",
    "-0",
    "1e2",
    "\t7 ",
    "٣",
    "1 2",
    "nan",
    "1e",
    ".",
    "1,2,3",
    ",,",
    "3,,4",
]
EDGE_CASE_TIMESTAMPS = [
    "2023-02-29 10:00:00.5",
    "2024-01-05 24:00:00.0",
    "2024-01-05 08:00:61.0",
    "2024-01-05 08:00:54.1234567",
    "2024-01-05T08:00:54.1",
    " 2024-01-05 08:00:54.1",
    "1969-12-31 23:59:59.999",
    "2024-04-07 03:15:00.5",
]
EDGE_CASE_AMOUNTS = [
    "$1,2,3",
    "-$0",
    "$ 5",
    "5 $ 5",
    "1e3",
    "Infinity",
    "NaN",
    "($7)",
    "$",
    "12d",
    "$.5",
]
EDGE_CASE_BIRTH_DATES = [
    *"29FEB00 29FEB23 29feb28 01FEB24 02FEB24 00JAN90 1JAN90 01JAN1990 01XXX90".split(),
    "01JAN90 ",
]
EDGE_CASE_CATEGORIES = ["", "z_", "z_z_No", "Z_No", "a||b", "\\N", "Über", " padded "]
EDGE_CASE_MESSAGE_BODIES = [
    b"",
    b" ",
    b"null",
    b"17",
    b"{}",
    b"\xff\xfe",
    b'[{"device_id": "a"}]',
    b'{"device_id": "a", "timestamp": "soon", "PID": "cut',
    b'{"device_id": "a\\"\\u00e9 ", "timestamp": 5, "PID": "P", "value": 1e2, "alarm_class": 99999999999}',
    b'{"device_id": "a", "timestamp": 1.5, "PID": "P", "value": 1, "alarm_class": 2.5}',
    b'{"device_id": "a", "timestamp": "5", "PID": "P", "value": "NaN", "alarm_class": true}',
    b'{"device_id": "a", "timestamp": 5, "pid": "P", "value": {"value": 1}, "alarm_class": [3]}',
    b'{"device_id": "a", "timestamp": 6, "PID": "UNBOUNDED", "value": 1e999, "alarm_class": 0}',
    b'{"device_id": "a", "timestamp": 5, "PID": "UNBOUNDED", "value": 1, "alarm_class": 0}',
]
EDGE_CASE_SENSOR_LINES = [
    "",
    ",,,,,",
    '"","","","","",""',
    'a,+5,,"PO""SITION","1,2",-0',
    'a,5,,POSITION,"1,2,3,4",2147483648',
    "a,9223372036854775808,,P,1,0",
    "a, 5,,P,1,0",
    "a,5.0,,P,1,0",
    'a,"5",,P"Q,R"S,1e3,"3',
    'a,5,,P,"1,0',
    '"""",5,,"""P",1,"',
    "😀,5,,P,Inf,٣",
    "😀😀😀😀😀😀😀😀😀😀😀😀😀😀,5,,ONLY_INFINITE,-inf,1",
]

type Record = dict[str, object]


class RecordCorruptor:
    """Inject data quality defects into lists of records, using a seed for reproducibility."""

    def __init__(self, seed: int, hot_policy: Record):
        self.random = random.Random(seed)
        self.hot_policy = hot_policy

    def set(
        self, records: list[Record], fraction: float, **choices: Sequence[object]
    ) -> None:
        for record in self.random.sample(records, math.ceil(fraction * len(records))):
            record.update(
                {name: self.random.choice(values) for name, values in choices.items()}
            )

    def blank(self, records: list[Record], filled: Collection[str] = ()) -> None:
        for name in list(records[0]):
            if name not in filled:
                self.set(records, 0.02, **{name: [None]})

    def with_copies(self, records: list[Record]) -> list[Record]:
        return (
            records
            + self.random.sample(records, len(records) // 20)
            + [records[0]] * (len(records) // 2)
        )

    def edge_times(self, count: int) -> list[int]:
        """Return timestamps around midnight and the Unix epoch, with gaps at and near the rule thresholds."""
        gaps_ms = [
            0,
            1,
            400,
            1_000,
            4_999,
            5_000,
            5_001,
            59_999,
            60_000,
            60_001,
            299_999,
            300_000,
            300_001,
        ]
        timestamps = []
        for origin, direction in ((MIDNIGHT_MS, 1), (MIDNIGHT_MS, -1), (0, 1), (0, -1)):
            timestamps.append(origin)
            for _ in range(count // 4):
                timestamps.append(
                    timestamps[-1] + direction * self.random.choice(gaps_ms)
                )
        return timestamps

    def raw_telemetry(self, records: list[Record]) -> list[Record]:
        choice = self.random.choice
        uniform = self.random.uniform
        self.set(records, 1 / 3, deviceid=[SKEWED_DEVICE_ID])
        self.set(records, 0.03, value_text=EDGE_CASE_NUMBERS)
        self.set(records, 0.03, timestamp_text=EDGE_CASE_TIMESTAMPS)
        for event_ms in self.edge_times(1_200):
            position = f"{uniform(-0.3, 0.3):.4f},{uniform(179.7, 180):.4f}"
            pid, text = choice(
                [
                    ("POSITION", position),
                    *[("VEHICLE_SPEED", f"{uniform(0, 120):.0f}")] * 3,
                ]
            )
            reading = dict(
                deviceid="edge",
                timemili=event_ms,
                timestamp_text=None,
                variable_name=pid,
                value_text=text,
            )
            records.append(
                reading | dict(alarmclass=choice([0, 3, 3, 3, 4, 4, 4, 4, 7]))
            )
        self.blank(records)
        return self.with_copies(records)

    def telemetry_messages(self, records: list[Record]) -> list[Record]:
        choice = self.random.choice
        for record in self.random.sample(records, len(records) // 3):
            with suppress(TypeError, ValueError):
                record["body"] = json.dumps(
                    json.loads(record["body"]) | {"device_id": SKEWED_DEVICE_ID}
                ).encode()
        boundary_messages = [
            encode_message_body(
                "edge",
                event_ms,
                choice(["VEHICLE_SPEED", "OIL_KPA"]),
                choice([10, 50, 90]),
                choice([0, 3, 4, 5, None]),
            )
            for event_ms in self.edge_times(600)
        ]
        for index, body in enumerate(
            EDGE_CASE_MESSAGE_BODIES + boundary_messages + boundary_messages[::7]
        ):
            arrival_ts = utc(2024, 2, 1) + timedelta(
                microseconds=choice([-1, 0, 999, 60_000_000, 3_600_001_000])
            )
            records.append(
                dict(
                    msg_offset=index**2 - 9_000,
                    msg_partition=-1,
                    msg_time=arrival_ts,
                    body=body,
                )
            )
        self.set(records, 0.02, body=[None])
        return self.with_copies(
            list({(r["msg_partition"], r["msg_offset"]): r for r in records}.values())
        )

    def raw_policies(self, records: list[Record]) -> list[Record]:
        self.set(records, 1 / 3, person_id=[self.hot_policy["person_id"]])
        self.set(
            records,
            0.1,
            income=EDGE_CASE_AMOUNTS,
            bluebook=EDGE_CASE_AMOUNTS,
            oldclaim=EDGE_CASE_AMOUNTS,
            clm_amt=EDGE_CASE_AMOUNTS,
        )
        self.set(records, 0.1, birth=EDGE_CASE_BIRTH_DATES)
        self.set(
            records,
            0.05,
            mstatus=EDGE_CASE_CATEGORIES,
            car_type=EDGE_CASE_CATEGORIES,
            red_car=["nOT  sure", "", "é-a"],
        )
        self.set(
            records, 0.05, clm_freq=[-1, 0, 40], claim_flag=[-1, 1, 2], car_age=[-1, 0]
        )
        self.blank(records, filled=["policy_id", "extract_ts"])
        return records + [records[1] | {"policy_id": -index} for index in range(30)]

    def policy_extracts(self, records: list[Record]) -> list[Record]:
        records = self.raw_policies(records)
        self.set(records, 0.2, policy_id=[self.hot_policy["policy_id"], None])
        reject_only_extract = records[0] | {
            "policy_id": None,
            "extract_ts": utc(2024, 2, 3, 12),
        }
        return self.with_copies([*records, reject_only_extract])

    def vehicle_history(self, records: list[Record]) -> list[Record]:
        self.set(records, 0.05, bluebook=[math.nan, math.inf, -1.0])
        self.set(records, 0.05, is_current=[True, False], version_no=[1, 7])
        self.blank(
            records, filled=["policy_id", "effective_start", "is_current", "version_no"]
        )
        for day in self.random.sample(range(1_800), len(records) // 2):
            start = utc(2019, 2, 1) + timedelta(
                days=day, microseconds=self.random.choice([0, 0, 1])
            )
            end = start + timedelta(days=self.random.choice([-1, 0, 1, 5, 9, 30, 200]))
            interval = dict(
                policy_id=self.hot_policy["policy_id"],
                effective_start=start,
                effective_end=end,
            )
            records.append(
                self.random.choice(records)
                | interval
                | ({} if day < 1_500 else {"effective_end": None})
            )
        conflicts = [
            dict(record)
            for record in records[:60:2]
            if record["policy_id"] != self.hot_policy["policy_id"]
        ]
        self.set(conflicts, 0.5, bluebook=[None, 5.0, 1e6])
        self.set(conflicts, 0.5, car_type=[None, "Ärmel", "A"])
        return self.with_copies(records + conflicts)

    def claim_feed(self, records: list[Record]) -> list[Record]:
        records = [
            record | {"claim_id": claim_id}
            for claim_id, record in enumerate(records * 2)
        ]
        self.set(records, 1 / 3, policy_id=[self.hot_policy["policy_id"]])
        self.set(records, 0.2, person_id=[self.hot_policy["person_id"]])
        self.set(
            records,
            0.1,
            claim_amount=[math.nan, math.inf, -math.inf, 0.0, -0.125, 0.375, 1e12],
        )
        self.set(
            records,
            0.2,
            claim_date=[
                date(2015, 6, 30),
                date(2022, 3, 1),
                date(2023, 3, 1),
                date(2023, 3, 2),
            ],
        )
        self.blank(records, filled=["claim_id"])
        return self.with_copies(records)

    def policy_csv(self, records: list[Record]) -> list[Record]:
        header = records[0]["line_text"]
        line = records[1]["line_text"]
        return records + _make_line_records(
            "later.csv", 1, [header, *[line] * 40, header, line + ",", line[:40], ""]
        )

    def telemetry_csv(self, records: list[Record]) -> list[Record]:
        header = records[0]["line_text"]
        line = records[1]["line_text"]
        return (
            records
            + _make_line_records("odd.csv", 1, [line, *EDGE_CASE_SENSOR_LINES, line])
            + _make_line_records("headless.csv", 5, [header, line])
        )

    def claim_intake(self, records: list[Record]) -> list[Record]:
        records = list({record["claim_id"]: record for record in records}.values())
        self.set(
            records,
            0.1,
            received_ts=[
                utc(2024, 1, 31, 23, 59, 59, 999_999),
                utc(2024, 2, 1),
                utc(1999, 1, 1),
            ],
        )
        self.blank(records, filled=["claim_id"])
        return self.with_copies(records)

    def claim_reviews(self, records: list[Record]) -> list[Record]:
        self.set(records, 1 / 3, claim_id=[records[0]["claim_id"]])
        self.blank(records, filled=["review_id"])
        return records

    def stage_runs(self, records: list[Record]) -> list[Record]:
        start = utc(2024, 1, 1)
        for platform in ("twin", "Twin"):
            for micros in (-1, 0, 4_999, 5_000, 1_005_000):
                end = start + timedelta(microseconds=micros)
                records.append(
                    dict(platform=platform, layer="gold", start_ts=start, end_ts=end)
                )
        return self.with_copies(records)


def write_corrupted_tables(source_dir: Path, folder: Path, seed: int = 1) -> None:
    """Write a corrupted copy of each table in ``source_dir`` to ``folder`` as a multi-file Parquet dataset."""
    tables = {
        name: pq.read_table(source_dir / f"{name}.parquet").to_pylist()
        for name in INPUT_SCHEMAS
    }
    corruptor = RecordCorruptor(seed, dict(tables["raw_policies"][0]))
    for name, schema in INPUT_SCHEMAS.items():
        corrupt: Callable[[list[Record]], list[Record]] = getattr(corruptor, name)
        records = corrupt(tables[name])
        corruptor.random.shuffle(records)
        for part in range(FILES_PER_TABLE):
            write_parquet(
                folder / f"{name}.parquet" / f"part-{part}.parquet",
                schema,
                records[part::FILES_PER_TABLE],
            )


def _make_line_records(
    file_name: str, first_line: int, lines: Sequence[str]
) -> list[Record]:
    return [
        dict(file_name=file_name, line_no=line_no, line_text=text)
        for line_no, text in enumerate(lines, first_line)
    ]
