"""Synthetic test data. All passengers, names and files are fictional, and many are intentionally corrupt."""

import math
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from purser.sources.tables import TABLE_SCHEMAS

CSV_HEADER = (
    "PassengerId,Survived,Pclass,Name,Sex,Age,SibSp,Parch,Ticket,Fare,Cabin,Embarked"
)
FEED_START = datetime(2024, 3, 1, tzinfo=UTC)
NULL_AND_NON_FINITE_VALUES = [None, math.nan, math.inf, -math.inf]

ARROW_SCHEMAS = {
    **{name: to_arrow_schema(schema) for name, schema in TABLE_SCHEMAS.items()},
    "events": pa.schema({"event_id": pa.int64(), "value": pa.float64()}),
    "lineitem": pa.schema(
        {
            **dict.fromkeys(["l_orderkey", "l_partkey", "l_suppkey"], pa.int64()),
            "l_linenumber": pa.int32(),
            **dict.fromkeys(
                ["l_quantity", "l_extendedprice", "l_discount", "l_tax"], pa.float64()
            ),
            "l_returnflag": pa.string(),
        }
    ),
}

EDGE_CASE_VALUES = {
    "survived": [None, 2, -1],
    "pclass": [None, 10, -4],
    "full_name": [
        *(
            None,
            "",
            "NA",
            "no title",
            "Vale,Mr. Tight",
            "Vale,  . Blank",
            "Vale, NA. Title",
            "Vale, mr. Lower",
        ),
        *(
            "Vale, the Countess. of Ash",
            "Vale, Dona. Wide",
            "Vale,\tMme \t. Tab",
            "Vale, Jr, Col. Two. Dots",
        ),
        *(
            'Vale, Ms. "Quoted" ',
            "Vale, Sir. Line\nBreak",
            "Vale, Dr. Two\r\nBreaks\r",
            "Жук, Mlle. Back\\slash\\",
        ),
    ],
    "sex": [None, "", "FEMALE", "Male", " male", "NA", "unknown"],
    "age": [
        *NULL_AND_NON_FINITE_VALUES,
        0.0,
        -0.0,
        -3.0,
        2.5,
        12.0,
        18.0,
        35.0,
        60.0,
        100.0,
        100.5,
        999.0,
    ],
    "sibsp": [None, -1, -3, 2**31 - 1],
    "parch": [None, -1, 9],
    "ticket": [None, "", " ", "NA", "007", "7", "t1", "#1", "A\\B"],
    "fare": [*NULL_AND_NON_FINITE_VALUES, 0.0, -0.0, -1.0, -0.5, -20.0, 1e-7, 5000.0],
    "cabin": [None, " ", "NA", "B1 B2", "b1", "É5", "\U0001d538", "Ａ"],
    "embarked": [None, "", "NA", "na", "s", "c", " C", "X"],
}

EDGE_CASE_FILES = [
    None,
    "",
    CSV_HEADER,
    f"{CSV_HEADER}\r\n",
    f'{CSV_HEADER}\r\n1,1,3,"Vale, Mr. ""Q""",male,1e1,0,0,007,.5,,S\r\n\r\n2,NA,"2","NA",,"",+1,-0,NA,5.,"",\r\n',
    f'{CSV_HEADER}\n3,1,3,"Vale, Mr\n4,1,3,Va"le,male,1,0,0,T,1,,S\n5,1,3,"Vale"x,male,1,0,0,T,1,,S\n6,1\n{CSV_HEADER}\n \n',
    f"{CSV_HEADER}\n7,1,3,V,male,1,0,0,T,1,5,,S\n8,1.0,3,V,male,1,0,0,T,1,,S\n9,1,3,V,male,NaN,0,0,T,1,,S\n,1,3,V,,,,,,,,",
    f"{CSV_HEADER}\n10,1,2147483648,V,,,,,,,,\n4294967296,1,2147483647,V,,,,,,,,\n11, 1,3,V,,,,,,,,\nNA,x,3,V,,,,,,,,",
    '"Survived","PassengerId","Notes"\n1,12,a\\\n0,13,"b,c"\n1,14,lone return\r',
    "Name,passengerid\nVale,15\n",
    "\n16\n",
]

SCHEMALESS_FILES = [
    'a,a,a.1,A,,,"x,""y""",a\r\n+1,"2",1e3,NA,,x,9223372036854775807,1\r\n007,NA,.5,"NA",,,9223372036854775808,1 \r\n',
    '""\n""\n"a""b"\n\nc,d\n"open\n',
    'a,"b\n1,2\n',
]


def passenger(passenger_id: int, **changes) -> dict:
    """Build a passenger record from default values, with `changes` as column overrides."""
    defaults = {
        "survived": 0,
        "pclass": 3,
        "full_name": "Vale, Mr. Orlo",
        "sex": "male",
        "age": 30.0,
        "sibsp": 0,
        "parch": 0,
        "ticket": "T1",
        "fare": 8.0,
        "cabin": "",
        "embarked": "S",
    }
    return {"passenger_id": passenger_id, **defaults, **changes}


def update(update_id: int, hours: float, passenger_id: int, **changes) -> dict:
    """Build an update feed message recorded `hours` hours after `FEED_START`."""
    recorded_at = FEED_START + timedelta(hours=hours)
    return {
        "update_id": update_id,
        "recorded_at": recorded_at,
        **passenger(passenger_id, **changes),
    }


def _random_passenger_fields(rng: random.Random) -> dict:
    valid_fields = {
        "survived": rng.randint(0, 1),
        "pclass": rng.randint(1, 3),
        "full_name": f"Vale, {rng.choice(['Mr', 'Mrs', 'Miss', 'Master', 'Rev', 'Prof'])}. Orlo",
        "sex": rng.choice(["female", "male"]),
        "age": rng.randint(1, 150) / 2,
        "sibsp": rng.choice([0, 0, 1, 2]),
        "parch": rng.choice([0, 0, 1]),
        "ticket": rng.choice(
            ["BLOCK", f"T{rng.randint(1, 60)}", f"T{rng.randint(1, 60)}"]
        ),
        "fare": round(rng.lognormvariate(2.5, 1), 4),
        "cabin": rng.choice(["", "", f"C{rng.randint(1, 30)}"]),
        "embarked": rng.choice("CCQS"),
    }
    return valid_fields | {
        name: rng.choice(values)
        for name, values in EDGE_CASE_VALUES.items()
        if rng.random() < 0.2
    }


def _with_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    """Duplicate 10% of the rows, repeat one row until it is about a third of the output (skew), and shuffle."""
    repeated = rows + rng.sample(rows, len(rows) // 10) + rows[:1] * (len(rows) // 2)
    return rng.sample(repeated, len(repeated))


def generate_edge_case_tables(seed: int, size: int = 400) -> dict[str, list[dict]]:
    """Generate rows for every table, with edge cases making up about 20% of the values."""
    rng = random.Random(seed)

    def generate_passengers(ids: range) -> list[dict]:
        return _with_duplicates(
            rng,
            [
                passenger(passenger_id, **_random_passenger_fields(rng))
                for passenger_id in ids
            ],
        )

    def random_measure() -> float | None:
        return (
            rng.choice([*NULL_AND_NON_FINITE_VALUES, -1.0, 0.0])
            if rng.random() < 0.2
            else round(rng.expovariate(0.1), 2)
        )

    existing_ids = range(2**33, 2**33 + size)
    updated_ids = [*existing_ids[: size // 4], *range(-size // 8, size // 8)]
    updates = [
        update(
            k,
            6 * rng.randint(0, 20),
            rng.choice(updated_ids),
            **_random_passenger_fields(rng),
        )
        for k in range(size)
    ]
    outcomes = [0, 0, 1, 1, 2, None]
    labels = [
        {"passenger_id": rng.randint(0, size), "survived": rng.choice(outcomes)}
        for _ in range(size)
    ]
    line_items = [
        {
            "l_orderkey": k,
            "l_linenumber": 1,
            "l_quantity": random_measure(),
            "l_tax": math.nan,
        }
        for k in range(size)
    ]
    return {
        "passenger_records": generate_passengers(existing_ids),
        "train_passengers": generate_passengers(range(-size, size // 10)),
        "holdout_passengers": generate_passengers(range(size * 3 // 4)),
        "holdout_labels": _with_duplicates(rng, labels),
        "passenger_updates": _with_duplicates(rng, updates),
        "passenger_files": [
            {
                "file_id": file_id,
                "file_name": f"desk/{file_id % 9}.csv",
                "csv_text": text,
            }
            for file_id, text in enumerate(EDGE_CASE_FILES)
        ],
        "undeclared_files": [
            {"file_id": file_id, "file_name": "any.csv", "csv_text": text}
            for file_id, text in enumerate([*SCHEMALESS_FILES, *EDGE_CASE_FILES])
        ],
        "ports": [
            {"port_code": "C", "port_name": "Cove"},
            {"port_code": "S", "port_name": "Sound"},
        ],
        "events": _with_duplicates(
            rng, [{"event_id": k // 2, "value": random_measure()} for k in range(size)]
        ),
        "lineitem": _with_duplicates(rng, line_items),
    }


def write_rows(path: Path, table_name: str, rows: list[dict]) -> None:
    """Write rows to a single Parquet file using the schema of the given table."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, ARROW_SCHEMAS[table_name]), path)


def write_tables(data_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write each table under `data_dir` as a directory of two Parquet files. Omitted tables are written empty."""
    for name in ARROW_SCHEMAS:
        for part in range(2):
            write_rows(
                data_dir / f"{name}.parquet" / f"part-{part}.parquet",
                name,
                tables.get(name, [])[part::2],
            )
    return str(data_dir)
