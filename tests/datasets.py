"""Small test datasets. All rows are synthetic, and many are deliberately invalid."""

import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from txnmill.schema import (
    CATEGORIES,
    FEED_SCHEMA,
    TRANSACTION_COLUMNS,
    TRANSACTION_SCHEMA,
)

_TRANSACTION = to_arrow_schema(TRANSACTION_SCHEMA)
_LEGACY_COLUMNS = "transaction_id user_id category amount num_past_txns tenure_days age day_of_week hour_of_day"
SCHEMAS = {
    "raw_transactions": _TRANSACTION,
    "txn_feed": to_arrow_schema(FEED_SCHEMA),
    "txn_corrections": pa.schema(
        [
            ("correction_id", pa.int64()),
            ("record_id", pa.int64()),
            ("issued_ts", pa.timestamp("us")),
            ("is_void", pa.bool_()),
            *_TRANSACTION,
        ]
    ),
    "txn_legacy": pa.schema(
        [*map(_TRANSACTION.field, _LEGACY_COLUMNS.split()), ("channel", pa.string())]
    ),
    "txn_csv_lines": pa.schema(
        [("line_id", pa.int64()), ("file_name", pa.string()), ("line", pa.string())]
    ),
    "orders": pa.schema(
        {
            "o_orderkey": pa.int64(),
            "o_totalprice": pa.float64(),
            "o_orderpriority": pa.string(),
        }
    ),
}

# Daylight saving time starts in New York on the following day (02:00 jumps to 03:00).
START = datetime(2025, 3, 8)

EDGE_CASE_CATEGORIES = (
    *(
        None,
        "",
        " food",
        "Food",
        "FOOD",
        "food_2",
        "food\t",
        "gift.cards",
        "a,b",
        "kid`s",
        "x y",
    ),
    *("café", "café", "旅行", "Ａ", "\U0001f600", "İ", "i", "K", "k"),
)
EDGE_CASE_VALUES = {
    "user_id": (None, 0, -5),
    "amount": (
        None,
        math.nan,
        math.inf,
        -math.inf,
        0.0,
        -1.0,
        -0.5,
        -20.0,
        9.99,
        9.99,
        20_000.0,
    ),
    "category": EDGE_CASE_CATEGORIES,
    "age": (None, 0, 999),
    "tenure_days": (None, -1, -30, 0),
    "num_past_txns": (None, -1, 0, 9_000),
    "avg_past_amount": (None, math.nan, math.inf, -1.0),
    "is_international": (None, 2),
    "hour_of_day": (None, 24, -1),
    "day_of_week": (None, 7),
    "label": (None, -1, 2),
}
EDGE_CASE_TIMESTAMPS = (
    None,
    None,
    datetime(1970, 1, 1),
    datetime(1500, 6, 1),
    datetime.max,
)

VALID_CSV_LINE = "7,11,12.50,food,30,100,5,40.25,0,13,2,0"
EDGE_CASE_CSV_LINES = (
    *(
        None,
        "",
        "\r",
        "\r\r",
        ",".join(TRANSACTION_COLUMNS),
        "user_id,",
        "user_id",
        " user_id,1",
    ),
    *(
        VALID_CSV_LINE,
        VALID_CSV_LINE + "\r",
        VALID_CSV_LINE + "\r\r",
        VALID_CSV_LINE + "\n",
        VALID_CSV_LINE + ",",
    ),
    *("," * 11, "," * 10, VALID_CSV_LINE.replace(",", ";"), VALID_CSV_LINE * 300),
    *(
        VALID_CSV_LINE.replace("food", text)
        for text in ('"a', '"a,b"', " Café ", "", "a\rb", "a\nb")
    ),
    *(
        VALID_CSV_LINE.replace("12.50", text)
        for text in (
            "N/A",
            "$1",
            "1e3",
            "NaN",
            "1.",
            ".5",
            "-",
            "+1",
            " 1",
            "-0.0",
            "１",
            "007",
        )
    ),
    *(
        VALID_CSV_LINE.replace("12.50", text)
        for text in ("9" * 18 + ".5", "9" * 19, "0." + "3" * 40)
    ),
    *(
        VALID_CSV_LINE.replace("100", text)
        for text in ("1.0", "-" + "9" * 18, "9" * 19, "-0")
    ),
)


def make_transaction(**overrides) -> dict:
    """Build a transaction from valid defaults and the given overrides."""
    defaults = (1, 1, 10.0, "food", 30, 9, 5, 20.0, 0, 12, 2, 0)
    return dict(zip(TRANSACTION_COLUMNS, defaults, strict=True)) | overrides


def make_record(
    record_id: int, received_day: float = 0, txn_day: float | None = 0, **overrides
) -> dict:
    """Build a feed record, with both timestamps given as day offsets from ``START``."""
    timestamps = {
        "received_ts": START + timedelta(days=received_day),
        "txn_ts": None if txn_day is None else START + timedelta(days=txn_day),
    }
    return {"record_id": record_id, **timestamps, **make_transaction(**overrides)}


def make_correction(
    correction_id: int, record_id: int, day: float, void=False, **overrides
) -> dict:
    metadata = {"correction_id": correction_id, "record_id": record_id, "is_void": void}
    metadata["issued_ts"] = START + timedelta(days=day)
    return metadata if void else metadata | make_transaction(**overrides)


def make_df(spark: SparkSession, table: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame from ``rows`` using the named table's schema."""
    spark_types = {
        pa.timestamp("us"): "timestamp_ntz",
        pa.int64(): "bigint",
        pa.bool_(): "boolean",
    }
    ddl = ", ".join(
        f"{f.name} {spark_types.get(f.type, f.type)}" for f in SCHEMAS[table]
    )
    return spark.createDataFrame(pa.Table.from_pylist(rows, SCHEMAS[table]), ddl)


def write_dataset(output_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write each table as a directory of two Parquet shards. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        path = output_dir / f"{name}.parquet"
        path.mkdir()
        for shard in range(2):
            rows = tables.get(name, [])[shard::2]
            pq.write_table(
                pa.Table.from_pylist(rows, schema), path / f"shard{shard}.parquet"
            )
    return str(output_dir)


def _make_edge_case_transaction(rng: random.Random) -> dict:
    transaction = make_transaction(
        user_id=rng.choice([17, 17, rng.randint(1, 40)]),
        transaction_id=rng.randint(1, 900),
        amount=round(rng.expovariate(1 / 50), 2),
        category=rng.choice(CATEGORIES),
        age=rng.randint(18, 79),
        tenure_days=rng.randint(0, 3649),
        num_past_txns=rng.randint(0, 499),
        avg_past_amount=round(rng.expovariate(1 / 45), 2),
        is_international=int(rng.random() < 0.15),
        hour_of_day=rng.randint(0, 2),
        day_of_week=rng.randint(0, 6),
        label=int(rng.random() < 0.2),
    )
    overrides = {
        name: rng.choice(values)
        for name, values in EDGE_CASE_VALUES.items()
        if rng.random() < 0.2
    }
    return transaction | overrides


def _make_edge_case_record(rng: random.Random, record_id: int) -> dict:
    received_ts = START + timedelta(
        days=rng.choice([0, 1, 1, 2, 7, 8]), hours=rng.randint(0, 23)
    )
    delay_hours = (0, 0, 0.5, 1, 5, 24, 24 + 1e-9, 30, 200, -3)
    txn_ts = received_ts - timedelta(hours=rng.choice(delay_hours))
    if rng.random() < 0.08:
        txn_ts = rng.choice(EDGE_CASE_TIMESTAMPS)
    transaction = _make_edge_case_transaction(rng)
    if rng.random() < 0.05:
        transaction["category"] = rng.choice(["crypto", "Crypto", "crypto "])
    transaction["memo"] = rng.choice([None, "", 'a\t"b"\nc'])
    return {
        "record_id": record_id,
        "received_ts": received_ts,
        "txn_ts": txn_ts,
    } | transaction


def _with_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    all_rows = rows + rng.choices(rows, k=len(rows) // 10) + rows[:1] * 20
    return rng.sample(all_rows, len(all_rows))


def make_edge_case_tables() -> dict[str, list[dict]]:
    """Build tables with many nulls, NaNs, infinities, ties, duplicates, and unusual text and times."""
    rng = random.Random(7)
    transactions = [_make_edge_case_transaction(rng) for _ in range(700)]
    feed = [_make_edge_case_record(rng, record_id) for record_id in range(400)]
    feed.append(make_record(400, received_day=30, txn_day=30, amount=None))
    corrections = [
        make_correction(
            correction_id,
            rng.randint(370, 420),
            rng.randint(1, 4),
            rng.random() < 0.25,
            **values,
        )
        for correction_id, values in enumerate(
            _make_edge_case_transaction(rng) for _ in range(120)
        )
    ]
    channels = (None, "", "web", "Web", "app")
    legacy = [
        _make_edge_case_transaction(rng) | {"channel": rng.choice(channels)}
        for _ in range(150)
    ]
    return {
        "raw_transactions": _with_duplicates(rng, transactions),
        "txn_feed": _with_duplicates(rng, feed),
        "txn_corrections": _with_duplicates(rng, corrections),
        "txn_legacy": _with_duplicates(rng, legacy),
        "txn_csv_lines": [
            {"line_id": line_id, "file_name": "export.csv", "line": line}
            for line_id, line in enumerate(EDGE_CASE_CSV_LINES * 2)
        ],
        "orders": [
            {
                "o_orderkey": key,
                "o_totalprice": row["amount"],
                "o_orderpriority": row["category"],
            }
            for key, row in enumerate(transactions)
        ],
    }


def make_degenerate_tables() -> dict[str, list[dict]]:
    """Build tables with constant or all-null columns and single-row groups."""
    constants = {
        "amount": 0.1,
        "category": None,
        "avg_past_amount": None,
        "tenure_days": -1,
    }
    return {
        "raw_transactions": [
            make_transaction(transaction_id=n, **constants) for n in range(107)
        ],
        "txn_feed": [
            *(make_record(record_id, amount=0.1) for record_id in range(13)),
            make_record(13, received_day=1, txn_day=1, amount=0.7),
            make_record(
                14, received_day=2, txn_day=None, amount=math.nan, user_id=None
            ),
        ],
        "txn_corrections": [make_correction(1, 3, day=1, void=True)],
        "txn_legacy": [{"transaction_id": 1}],
        "txn_csv_lines": [{"line_id": 1, "file_name": "export.csv"}],
        "orders": [{"o_orderkey": 1, "o_totalprice": 5.0}],
    }
