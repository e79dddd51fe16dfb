"""A small fleet dataset covering the edge cases that the jobs must handle.

All data is synthetic, and the malformed text is intentional.
"""

from __future__ import annotations

import csv
import io
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from doorpulse import schemas
from doorpulse.schemas import INCIDENTS, LANDING, LOGS, TABLES

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
CUTOFF = datetime(2025, 1, 1, 23, 59, 59)
HOT_DOOR = "P-XA-1"
DOORS = [HOT_DOOR, "p-xa-1", "P-XA-1 ", "", "G-É'\\"]
DOORS += [f"{family}-XB-{number}" for family in "PIG" for number in range(8)]
TEXTS = {
    "door_type": [
        schemas.PEDESTRIAN_DOOR,
        schemas.INDUSTRIAL_DOOR,
        schemas.GARAGE_DOOR,
        'Trial "Mk 2"',
    ],
    "usage_scenario": ["low", "heavy", "Low", "it's ${spark.app.name} \\"],
    "installation_environment": ["Lobby", "Bay", "bay", "Étage"],
    "motor_command": [
        "open",
        "open",
        "OPEN",
        "oPen",
        " open",
        "open\n",
        "close",
        "(NULL)",
        "dump " * 500,
    ],
    "country_id": ["XA", "XB", "far too long an id"],
    "country_name": ["Åland, North", "ÅLAND, NORTH", "Zed", "\U0001f6aa", "～"],
    "customer_type": ["business", "household"],
    "maintenance_type": ["Check", " Check　", "nan", "0", "Repair"],
    "alert_type_id": ["AL-0", "AL-1", "AL-2", "AL-3", "AL-4", "AL-5", "AL-99"],
    "context_criticality_id": ["CX-0", "CX-1", "CX-99"],
    "safety_related": ["Y", "N", "y"],
    "description": [
        'a, "b"\\',
        "two\nlines",
        "two\r\nlines",
        " padded ",
        "",
        "é" * 300,
    ],
}
TEXTS["environment_type"] = TEXTS["installation_environment"][:3]
MALFORMED_VALUES = {
    "string": [
        "NA",
        " NA",
        "nan",
        "\tnan\xa0",
        "  ",
        "　padded ",
        "#N/A",
        "back\\",
        '"',
        'x,"y"',
    ],
    "int": ["+7", "-0", " 12 ", "1.0", "2147483648", "-2147483648", "9+", "٣"],
    "double": [
        "1,5",
        ".5",
        "5.",
        "1e3",
        "1e999",
        "inf",
        "Infinity",
        "7d",
        "0x10",
        " NaN",
        "3 °C",
    ],
    "boolean": ["TRUE", "fAlse", "1", "0", "yes", "t", "2"],
    "timestamp_ntz": [
        "2025-02-04",
        "2025-02-30",
        "2025",
        "2025-2-4",
        "2025-02-04T06:00:00",
        "2025-03-09 02:30:00",
    ],
}
OFFSETS = [
    timedelta(0),
    timedelta(microseconds=1),
    timedelta(microseconds=-1),
    timedelta(seconds=1),
]


def write_tables(output_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write all tables as Parquet files. Missing tables are written empty and missing columns as null."""
    output_dir.mkdir(exist_ok=True)
    ddls = {name: table.ddl for name, table in TABLES.items()}
    ddls |= {name: f"{ddls[name]}, upload_date date" for name in (*LOGS, INCIDENTS)}
    for name, ddl in (ddls | {LANDING: schemas.LANDING_DDL}).items():
        schema = pa.schema(
            (column, ARROW_TYPES[dtype])
            for column, dtype in map(str.split, ddl.split(","))
        )
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), schema),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def make_landing_rows(files: dict[tuple[str, str], list[str]]) -> list[dict]:
    """Build landing table rows from a mapping of (table, file name) to lines."""
    rows = [
        dict(
            table_name=table,
            file_name=file,
            line_no=line_no,
            line_text=text,
            upload_date=date(2025, 2, 4 + index % 2),
        )
        for index, ((table, file), lines) in enumerate(files.items())
        for line_no, text in enumerate(lines, start=1)
    ]
    return [{"line_id": index, **row} for index, row in enumerate(rows)]


def make_edge_case_fleet(seed: int = 7) -> dict[str, list[dict]]:
    """Generate tables with nulls, ties, boundary timestamps, a DST transition, late-arriving rows, near-identical
    IDs, and one hot door whose duplicates of a single row make up a third of the readings and incidents.
    """
    rng = random.Random(seed)
    tables = {}
    for name in (*LOGS, INCIDENTS):
        rows = [
            _random_row(rng, name) for _ in range(100 if name == INCIDENTS else 400)
        ]
        rows += [rows[0] | {"door_id": HOT_DOOR, "event_time": CUTOFF}] * (
            len(rows) // 2
        )
        tables[name] = [
            row | {"upload_date": date(2024, 12, 28) + timedelta(rng.randrange(40))}
            for row in rows
        ]
    tables[INCIDENTS] = [
        row | {"incident_id": f"{rng.choice('Nné')}-{index}"}
        for index, row in enumerate(tables[INCIDENTS])
        if not (row["door_id"] or "").endswith(("6", "7"))
    ]
    tables[schemas.GARAGE_LOG] += [
        {
            "door_id": door,
            "event_time": CUTOFF,
            "motor_temperature": temperature,
            "upload_date": date(2025, 1, 2),
        }
        for door, temperatures in {
            "single": [20.25],
            "tie": [30.0, 30.125, 30.25],
            "cold": [None],
            "huge": [1e9, 3e9],
        }.items()
        for temperature in temperatures
    ]
    tables[schemas.REGISTRY] = [
        _random_row(rng, schemas.REGISTRY) | {"door_id": door}
        for door in [*DOORS[:-2], "silent"]
    ]
    serviced_doors = [*DOORS[::2], "I-gone"]
    tables[schemas.MAINTENANCE] = [
        _random_row(rng, schemas.MAINTENANCE) | {"door_id": door}
        for door in serviced_doors
    ]
    for name in [name for name in TABLES if name not in tables]:
        rows_by_key = {
            tuple(row[column] for column in TABLES[name].key): row
            for row in (_random_row(rng, name) for _ in range(60))
        }
        tables[name] = [
            row
            for key, row in rows_by_key.items()
            if None not in key and not key[0].endswith("99")
        ]
    for row, description in zip(tables[schemas.ALERT_TYPES], TEXTS["description"]):
        row["description"] = description
    tables[LANDING] = make_landing_rows(_make_delivery_files(rng, tables))
    rng.shuffle(tables[LANDING])
    return tables


def _random_timestamp(rng: random.Random) -> datetime:
    if rng.random() < 0.05:
        return datetime(2025, 3, 9, 1) + timedelta(minutes=10 * rng.randrange(18))
    day_end = CUTOFF + timedelta(
        days=rng.choice([-4, -2, -2, -1, 0, 0, 1, 2, 2, 4, 8, 15, 30, 32])
    )
    lookback = rng.choice(
        [timedelta(0), timedelta(minutes=10), timedelta(seconds=rng.randrange(86_400))]
    )
    return day_end - lookback + rng.choice(OFFSETS)


def _random_row(rng: random.Random, table: str) -> dict:
    def random_value(field: schemas.Field) -> object:
        if rng.random() < 0.08:
            return None
        if field.name == "door_id":
            return rng.choice([*DOORS, *[HOT_DOOR] * 8])
        if field.type == "string":
            return rng.choice(
                TEXTS.get(field.name) or [f"N-{number}" for number in range(40)]
            )
        if field.type == "timestamp_ntz":
            return _random_timestamp(rng)
        values_by_type = {
            "int": rng.randrange(12),
            "double": round(rng.uniform(-5, 60), 2),
            "boolean": rng.random() < 0.2,
        }
        return values_by_type[field.type]

    return {field.name: random_value(field) for field in TABLES[table].fields}


def _to_csv_line(values: list) -> str:
    buffer = io.StringIO()
    single_line_values = [
        value.replace("\r", "").replace("\n", " ") if isinstance(value, str) else value
        for value in values
    ]
    csv.writer(buffer).writerow(single_line_values)
    return buffer.getvalue().removesuffix("\r\n")


def _make_delivery_files(
    rng: random.Random, tables: dict[str, list[dict]]
) -> dict[tuple[str, str], list[str]]:
    def make_dirty_line(table: str) -> str:
        row = _random_row(rng, table)
        for field in TABLES[table].fields:
            if isinstance(row[field.name], datetime):
                row[field.name] = row[field.name].replace(microsecond=0)
            if rng.random() < 0.15:
                row[field.name] = rng.choice(MALFORMED_VALUES[field.type])
        return _to_csv_line(list(row.values())[: 5 if rng.random() < 0.1 else None])

    files = {}
    for table in (
        schemas.INDUSTRIAL_LOG,
        schemas.GARAGE_LOG,
        INCIDENTS,
        schemas.REGISTRY,
        schemas.MAINTENANCE,
    ):
        header = ",".join(TABLES[table].columns)
        for name in ("a b.csv", "../_b[1].csv"):
            lines = [make_dirty_line(table) for _ in range(50)]
            files[table, name] = [
                header,
                "",
                " \t",
                ",,,",
                'NA,"",null',
                "\xa0",
                header,
                *lines,
                lines[0],
            ]
    for table in (schemas.GARAGE_LOG, schemas.REGISTRY):
        num_fields = len(TABLES[table].fields)
        files[table, "a b.csv"] += [
            _to_csv_line(["a,b"] * num_fields) + ",",
            "," * num_fields,
            _to_csv_line(["x"] * (num_fields + 3)),
        ]
    for table in (schemas.ALERT_TYPES, schemas.USAGE_CATALOG, schemas.INSTALLED_BASE):
        lines = [_to_csv_line(list(row.values())) for row in tables[table]]
        files[table, "all.csv"] = [",".join(TABLES[table].columns), *lines]
    files[schemas.INSTALLED_BASE, "all.csv"] += [
        f"XA,,Slider,{scenario},Bay,5," for scenario in ("", "(NULL)", "NA")
    ]
    files[schemas.CONTEXTS, "only the header.csv"] = [
        ",".join(TABLES[schemas.CONTEXTS].columns)
    ]
    files["site_notes", "notes.csv"] = [
        "Visit Date,downtime,day,flag,bit,big,huge,a.b,none,update_time",
        "2025-02-04,2025-02-04,2025-02-04,TRUE,1,9223372036854775807,9223372036854775808,1,,2025-02-04",
        "2025-02-04 06:02:39,2025-02-05,2025-02-05,false,0,-1,1,.5,NA,2025-02-30",
    ]
    return files
