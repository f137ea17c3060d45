"""Small synthetic source tables covering the edge cases that can occur in real data."""

from __future__ import annotations

import datetime
import random
from collections.abc import Mapping, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tablewright.sources import catalog
from tablewright.sources.catalog import LOOKUP_JOIN_KEYS, LOOKUP_TABLES, SCHEMAS

EDGE_CASE_TEXTS = [
    "",
    " ",
    "NA",
    "null",
    "0700",
    "07E2",
    " padded ",
    "a,b",
    'say "hi"',
    '"',
    "back\\slash\\",
    "it's ${odd}",
    "#hash",
    "two\nlines",
    "dos\r\nlines",
    "lone\rreturn",
    "caf\u00e9",
    "cafe\u0301",
    "\uff21",
    "\U0001f3e0",
]

FIRST_ID = 2**40
HOT_PARCEL_ID = FIRST_ID

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
_NON_NULL_COLUMNS = {
    "parcelid",
    "loaded_at",
    "customer_id",
    "passenger_id",
    "specimen_id",
}
_DESCRIPTIONS = [
    "Detached house",
    "detached house",
    "Row house",
    None,
    "Shop, with dwelling",
    "",
]

Rows = list[dict]


def build_tables() -> dict[str, Rows]:
    """Generate all twelve source tables deterministically from a fixed seed."""
    rng = random.Random(7)
    tables = {
        catalog.PROPERTIES: _generate_properties(rng),
        catalog.TRANSACTIONS: _generate_transactions(rng),
        catalog.CUSTOMERS: _add_duplicates_and_ids(
            "customer_id", [_generate_customer(rng) for _ in range(400)]
        ),
        catalog.PASSENGERS: _add_duplicates_and_ids(
            "passenger_id", [_generate_passenger(rng) for _ in range(500)]
        ),
        catalog.FLOWERS: _add_duplicates_and_ids(
            "specimen_id", [_generate_flower(rng) for _ in range(240)]
        ),
    }
    for table, description_col in LOOKUP_TABLES.items():
        tables[table] = [
            {LOOKUP_JOIN_KEYS[table]: i, description_col: d}
            for i, d in enumerate(_DESCRIPTIONS)
        ]
    return tables


def write(output_dir: Path, tables: Mapping[str, Rows]) -> str:
    """Write each table to `<table>.parquet`, as the jobs expect, and return the directory path."""
    for table, rows in tables.items():
        write_parquet_file(output_dir / f"{table}.parquet", table, rows)
    return str(output_dir)


def write_parquet_file(path: Path, table: str, rows: Sequence[dict]) -> None:
    schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in SCHEMAS[table].items()}
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)


def _inject_missing_values(
    rng: random.Random, row: dict, **missing_rates: float
) -> dict:
    """Randomly set values to null in place. A double may become NaN instead.

    A few rows get a much higher default missing rate; `missing_rates` overrides it per column.
    """
    default_rate = 0.6 if rng.random() < 0.04 else 0.03
    for name, value in row.items():
        if name not in _NON_NULL_COLUMNS and rng.random() < missing_rates.get(
            name, default_rate
        ):
            row[name] = (
                rng.choice([None, float("nan")]) if isinstance(value, float) else None
            )
    return row


def _add_duplicates_and_ids(id_col: str, rows: Rows) -> Rows:
    """Append duplicate rows, then assign every row a non-contiguous ID that exceeds 32 bits."""
    return [
        {**row, id_col: FIRST_ID - 7 * i}
        for i, row in enumerate(rows + rows[:20] + rows[:1] * 9)
    ]


def _generate_properties(rng: random.Random) -> Rows:
    rows = []
    for i in range(300):
        area = float(round(rng.lognormvariate(7.3, 0.4)))
        tax_value = float(round(area * rng.uniform(150, 250), -3))
        lat_offset, lon_offset = rng.choice([(0, 0), (9000, 1000), (4000, 9000)])
        row = {
            "parcelid": FIRST_ID + 3 * i,
            **{
                name: rng.randrange(len(_DESCRIPTIONS) + 1)
                for name in LOOKUP_JOIN_KEYS.values()
            },
            "bedroomcnt": float(rng.choice([0, 2, 2, 3, 3, 3, 4, 4, 7, 9])),
            "bathroomcnt": rng.choice([1.0, 1.5, 2.0, 2.0, 2.5, 3.0, 6.0]),
            "calculatedfinishedsquarefeet": area if i % 50 != 7 else 0.0,
            "lotsizesquarefeet": float(round(rng.lognormvariate(8, 1))),
            "garagecarcnt": float(rng.randrange(3)),
            "poolcnt": 1.0,
            "unitcnt": rng.choice([1.0] * 8 + [2.0, 40.0]),
            "yearbuilt": float(1920 + lat_offset // 150 + rng.randrange(20)),
            "latitude": 40_500_000.0 + lat_offset + rng.randrange(1500),
            "longitude": -131_600_000.0 + lon_offset + rng.randrange(1500),
            "taxvaluedollarcnt": tax_value if i % 60 != 11 else 0.0,
            "taxamount": round(tax_value * rng.uniform(0.01, 0.014), 2),
            "assessmentyear": 2016,
            "fips": rng.choice([9, 10, 10, 10, 100]),
            "regionidzip": rng.choice([FIRST_ID] * 10 + list(range(20))),
            "propertycountylandusecode": rng.choice(["0700", "700", "07E2", "07e2"]),
            "propertyzoningdesc": rng.choice(EDGE_CASE_TEXTS),
            "taxdelinquencyflag": rng.choice("Yy"),
        }
        missing_rates = dict.fromkeys(
            ["poolcnt", "storytypeid", "taxdelinquencyflag"], 0.8
        )
        rows.append(
            row
            if row["parcelid"] == HOT_PARCEL_ID
            else _inject_missing_values(rng, row, **missing_rates)
        )
    return rows


def _generate_transactions(rng: random.Random) -> Rows:
    """Generate skewed sales: a third are for the hot parcel, with many duplicates on its latest date."""
    start_date = datetime.date(2017, 1, 1)

    def generate_sale(parcel_id: int, day_offset: int) -> dict:
        price = float(round(rng.lognormvariate(12.5, 0.5), rng.choice([0, -4])))
        error = rng.gauss(0, 0.1) * rng.choice([1, 1, 1, 5])
        return {
            "parcelid": parcel_id,
            "logerror": rng.choice([error] * 18 + [0.0, -0.0]),
            "transactiondate": start_date + datetime.timedelta(day_offset),
            "saleprice": price if rng.random() > 0.02 else 0.0,
            "estimate": float(round(price * (1 + error))),
        }

    parcel_ids = [FIRST_ID + 3 * rng.randrange(1, 310) for _ in range(560)]
    rows = [
        _inject_missing_values(rng, generate_sale(parcel_id, 13 * rng.randrange(30)))
        for parcel_id in parcel_ids
    ]
    rows += [
        _inject_missing_values(
            rng, generate_sale(HOT_PARCEL_ID, 20 * rng.randrange(16))
        )
        for _ in range(260)
    ]
    rows += rows[:40] + [generate_sale(HOT_PARCEL_ID, 300)] * 40
    rng.shuffle(rows)
    first_loaded_at = datetime.datetime(2017, 1, 2)
    hour = datetime.timedelta(hours=1)
    return [
        {**row, "loaded_at": first_loaded_at + i * hour} for i, row in enumerate(rows)
    ]


def _generate_customer(rng: random.Random) -> dict:
    income, score = rng.choice([(25, 20), (25, 80), (55, 50), (90, 15), (90, 82)])
    age = rng.choice([0, 30, 40, 80, 81, *range(18, 70)])
    row = {
        "gender": rng.choice(["Female", "Male"] * 8 + ["male", " Male", ""]),
        "age": age,
        "annual_income": rng.choice([income + rng.randint(-6, 6)] * 60 + [0, 151]),
        "spending_score": score + rng.randint(-8, 8) - (5 if age > 40 else 0),
    }
    return _inject_missing_values(rng, row)


def _generate_passenger(rng: random.Random) -> dict:
    sex = rng.choice(["female", "male", "male", "Male"])
    ticket_class = rng.randint(1, 3)
    siblings = rng.choice([0, 0, 0, 1, 1, 5])
    parents = rng.choice([0] * 9 + [2])
    row = {
        "survived": int(
            rng.random() < (0.95 if sex == "female" else 0.45 - 0.12 * ticket_class)
        ),
        "pclass": ticket_class,
        "sex": sex,
        "age": round(rng.uniform(0.2, 70), 1),
        "sibsp": siblings,
        "parch": parents,
        "fare": rng.choice(
            [round(rng.lognormvariate(4 - ticket_class / 2, 0.7), 2)] * 20 + [0.0]
        ),
        "embarked": rng.choice(["K", "k", "V", ""]),
        "class": ["Saloon", "Cabin", "Berth"][ticket_class - 1],
        "deck": rng.choice("PQR"),
        "embark_town": rng.choice(EDGE_CASE_TEXTS[-6:]),
        "alone": int(siblings + parents == 0),
    }
    return _inject_missing_values(rng, row, age=0.2, deck=0.77)


def _generate_flower(rng: random.Random) -> dict:
    species_params = [("minor", 1.5, 0.3), ("media", 4, 1.3), ("maior", 6, 2.2)]
    species, length, width = rng.choice(species_params)
    row = {
        "sepal_length": round(rng.gauss(4 + length / 2, 0.4), 2),
        "sepal_width": round(rng.gauss(3, 0.3), 2),
        "petal_length": round(rng.gauss(length, 0.3), 2),
        "petal_width": round(rng.gauss(width, 0.12), 2),
        "species": rng.choice([species] * 30 + [species.title(), "minor/media?", ""]),
    }
    return _inject_missing_values(rng, row)
