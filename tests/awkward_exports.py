"""Small synthetic exports that cover edge cases.

They include cases that are rare in typical data: infinities, negative zero, orphaned foreign keys,
readings exactly on a threshold, timestamps before 1970, and times in the session time zone's
DST gap.
"""

from __future__ import annotations

import math
import random
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq

from meterloom.domain import ENERGY, HUMIDITY, POWER, TEMPERATURE
from meterloom.sources.exports import SCHEMAS
from tests.builders import MEASURE_IDS, make_arrow_table, ts, tag

TAGS = [
    (1, 1, 1, MEASURE_IDS[POWER], "CH00000001", None, None, True),
    *(tag(n, TEMPERATURE, bounds=("0.1", "26")) for n in (2, 3, 4)),
    tag(5, 5),
    *(tag(n, HUMIDITY, bounds=(None, "55.5")) for n in (6, 7)),
    *(tag(n, ENERGY) for n in (8, 9)),
    tag(10, ENERGY, building=2, location=2),
    tag(11, POWER, building=2, location=1),
    tag(12, TEMPERATURE, active=False),
    tag(13, ENERGY, active=None),
    *(tag(13 + i, measure, building=99) for measure, i in MEASURE_IDS.items()),
    *(tag(17 + i, measure, location=99) for measure, i in MEASURE_IDS.items()),
    tag(22, 99),
    tag(23, 6),
    tag(24, POWER, location=2),
    tag(25, TEMPERATURE, building=2, location=2),
    tag(26, HUMIDITY),
]
REPORTING_TAG_IDS = [*range(1, 24), 77]

# Start times of series that cross the lookback boundary, a month end, midnight and a DST change.
START_TIMES = [
    "2024-02-29 22:00",
    "2024-03-01 22:00",
    "2026-02-28 21:00",
    "2026-03-08 01:00",
]
STEP_SECONDS = [
    1e-6,
    0.25,
    10,
    10,
    10,
    59,
    60,
    60,
    60,
    60.000001,
    300,
    900,
    1800,
    3600,
    6000,
    7200,
    7201,
]
VALUES = [0.0, -0.0, 0.1, 17.5, 18.0, 24.0, 26.0, 26.5, 50.0, 55.5, -3.0, 1e6]


def _generate_measurements(rng: random.Random) -> list[tuple]:
    values_by_key = {(ts("2026-03-01 22:00"), 24): 4.0}
    for tag_id in REPORTING_TAG_IDS:
        for start in START_TIMES:
            time, value = ts(start), rng.choice(VALUES)
            for _ in range(25):
                if rng.random() < 0.3:
                    value = rng.choice(VALUES)
                infinity = rng.choice([math.inf, -math.inf])
                values_by_key[time, tag_id] = infinity if rng.random() < 0.02 else value
                time += timedelta(seconds=rng.choice(STEP_SECONDS))
                time = time.replace(microsecond=0) if rng.random() < 0.5 else time
        for boundary_time in (
            "1969-12-31 23:59:59.5",
            "2030-12-31 23:59:59.999999",
            "2031-01-01",
        ):
            values_by_key[ts(boundary_time), tag_id] = rng.choice(VALUES)
    for hour in range(200):
        time, signal = ts("2026-02-20") + timedelta(hours=hour), math.sin(hour / 5)
        noise = rng.gauss(0, 1)
        hourly_values = {
            1: 9 + signal + noise,
            11: 5 + noise,
            14: signal,
            18: 22 + signal,
            25: 21.1,
        }
        values_by_key |= {
            (time, tag_id): value for tag_id, value in hourly_values.items()
        }
        values_by_key[time, 2] = 22 + 2 * signal + (40 if hour == 150 else 0)
    return [(*key, value) for key, value in values_by_key.items()]


def _generate_incoming_readings(
    rng: random.Random, measurements: list[tuple]
) -> list[tuple]:
    keys = [row[:2] for row in rng.sample(measurements, 60)]
    keys += [(time + timedelta(minutes=40), tag_id) for time, tag_id in keys]
    keys += [
        (None, 2),
        (ts("2025-06-01"), None),
        (ts("2024-01-01"), 1),
        (ts("2025-06-01"), 8),
    ]
    values = [*VALUES, None, math.nan, math.inf]
    cells = [
        (path, ts(modified), row_no, 4, *rng.choice(keys), rng.choice(values))
        for path in ("a.xlsx", "Ａ.xlsx", "𠀋.csv")
        for modified in ("2026-03-08 02:30", "2026-03-09")
        for row_no in range(40, 120)
    ]
    return cells + rng.sample(cells, 50)


PATHS = [
    *(
        f"inbox/{name}"
        for name in ("_a.xlsx", ".csv", "記録.csv", "a.XLSX", "a.csv ", "old/a.csv")
    ),
    *("a.xlsx", "inbox.csv", "inbox2/a.csv", "x/inbox/a.csv", "inbox//a.csv", ""),
]

DATE_CELLS = [
    *(
        ("number", t)
        for t in ("46083", "46089.9", "4.6083E4", "0", "-0.0", "0.5", "-1.5", "1e300")
    ),
    *(
        ("text", t)
        for t in ("2026-3-8", " 2026/03/08 x", "20260308T", "3/8/2026", "2026/2/30")
    ),
    *(
        ("text", t)
        for t in (
            "2026-3/8",
            "26-3-8",
            "2026-03",
            "0000-01-01",
            "２０２６-3-8",
            " ",
            "",
        )
    ),
    ("datetime", "2030-12-31 08:00:00"),
    ("error", "#REF!"),
    (None, "2024-01-01"),
    ("text", None),
    None,
]
TIME_CELLS = [
    *(
        ("number", t)
        for t in ("0", "0.1", "0.99999999", "0.9999999999", "1", "-0.25", "1e300")
    ),
    *(
        ("text", t)
        for t in ("2", " 2 : 30 ", "002:30:059", "2:30:00:x", "24:00", "2:60", "2:")
    ),
    *(("text", t) for t in ("2:30:60", "2:30:00.5", "+2", "２:30", "9" * 30)),
    ("datetime", "1900-01-01 23:59:59"),
    ("time", "02:30:00"),
    ("bool", "true"),
    None,
]
NUMBER_CELLS = [
    *(("number", t) for t in ("0.1", "26", "26.0001", "-0", "1E1", "1e999", "55.5")),
    *(
        ("text", t)
        for t in ("　１２ ", "1_0.2_5e-0_1", "5.", "+.5", "-INF", "Infinity", "-nan")
    ),
    *(
        ("text", t)
        for t in ("1__0", "_1", "1_", "1,0", "2d", "0x1A", "２．５", ".", "1e", " ", "")
    ),
    ("bool", "true"),
    ("bool", "false"),
    ("time", "12"),
    (None, "12"),
    None,
]
TAG_CODE_CELLS = [
    *(
        ("text", t)
        for t in ("T2", "T2", "T6", "T8", "T12", "t2", "T2 ", "Ｔ６", "0", "false")
    ),
    ("number", "0.0"),
    ("number", "7"),
    ("bool", "false"),
    ("bool", "true"),
    None,
]


def _generate_sheet_rows(rng: random.Random) -> list[tuple]:
    rows = [
        ("bare", ts("2026-03-02"), 1, []),
        ("headless", ts("2026-03-02"), 40, NUMBER_CELLS),
    ]
    for n in range(4):
        file_key = (f"sheet {n}", ts("2026-03-02") + timedelta(days=n))
        header = [
            cell
            for code in rng.sample(TAG_CODE_CELLS, len(TAG_CODE_CELLS))
            for cell in (TAG_CODE_CELLS[0], code)
        ]
        rows += [
            (*file_key, 36, [None, None, *header]),
            (*file_key, 39, [DATE_CELLS[0], TIME_CELLS[0], *NUMBER_CELLS]),
        ]
        date_time_pairs = [(day, TIME_CELLS[1]) for day in DATE_CELLS] + [
            (DATE_CELLS[8], time) for time in TIME_CELLS
        ]
        for row_no, date_time_pair in enumerate(date_time_pairs if n else [], start=40):
            values = rng.choices(NUMBER_CELLS, k=rng.randrange(35))
            rows.append((*file_key, row_no, [*date_time_pair, *values]))
    return rows


IDS = ["1", "1", "2", "2.0", " 3 ", "3.9", "-0.5", "2e0", "1e19", "9007199254740993"]
IDS += ["x", "１", None]
BOUNDS = ["0.1", "26", "1.0005", "-1.0005", "9999999.9994", "9999999.9995", "1e-9"]
BOUNDS += ["NaN", "inf", None]
TEXT_VALUES_BY_COLUMN = {
    "building_name": ["Hall", "hall", "", None],
    "location_name": ["Room", "Room ", None],
    "measure_type_name": [TEMPERATURE, None],
    "tag_code": ["T2", "T3", "T12", "T13", "new", "𠀋" * 10, "x" * 11, None],
    "floor": ["1F", "１F", None],
    "unit": ["𠀋" * 5, "kW    ", None],
    "is_active": ["false", "FALSE", "true", None],
    "min_value": BOUNDS,
    "max_value": BOUNDS,
} | dict.fromkeys(("building_id", "location_id", "measure_type_id", "tag_id"), IDS)


def _generate_master_rows(rng: random.Random) -> list[tuple]:
    def generate_cells() -> list[tuple]:
        headers = [
            rng.choice([name] * 8 + [f"*{name}.1", name.upper()])
            for name in TEXT_VALUES_BY_COLUMN
        ]
        cells = [
            (header, rng.choice(texts))
            for header, texts in zip(headers, TEXT_VALUES_BY_COLUMN.values())
        ]
        return cells + rng.choices([*cells, None, (None, "1")], k=rng.randrange(2))

    tables = (
        "tbl_buildings",
        "tbl_locations",
        "tbl_measure_types",
        "tbl_tags",
        "tbl_other",
    )
    return [
        (f"draft {n}", t, r, generate_cells())
        for n in range(8)
        for t in tables
        for r in range(1, 9)
    ]


def write(folder: Path) -> None:
    rng = random.Random(7)
    measurements = _generate_measurements(rng)
    measure_names = {i: name for name, i in MEASURE_IDS.items()} | {
        5: TEMPERATURE,
        6: f"{TEMPERATURE} ",
    }
    rows_by_table = {
        "buildings": [(1, "Hall"), (2, "Ｈall, 'east' ")],
        "locations": [
            (1, 1, "Room", "1F"),
            (2, 1, "Room", "１F"),
            (3, 99, "Attic", "RF"),
        ],
        "measure_types": [(i, name, "u") for i, name in measure_names.items()],
        "tags": TAGS,
        "measurements": measurements,
        "incoming_readings": _generate_incoming_readings(rng, measurements),
        "logger_files": [(path, ts("2026-03-02"), path.encode()) for path in PATHS],
        "sheet_rows": _generate_sheet_rows(rng),
        "master_rows": _generate_master_rows(rng),
    }
    write_exports(folder, rows_by_table)


def write_exports(folder: Path, rows_by_table: dict[str, list[tuple]]) -> None:
    """Write every export as Parquet. Tables missing from `rows_by_table` are written empty."""
    for table, ddl in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(ddl, rows_by_table.get(table, [])),
            folder / f"{table}.parquet",
        )
