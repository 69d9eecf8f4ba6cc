"""Builders for small test input tables. All names, numbers and corrupted cells are synthetic."""

import datetime as dt
import random
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from orderpulse.sources.schemas import LINE_CONTENT_SCHEMA, TABLE_SCHEMAS

TODAY = dt.date(2024, 12, 31)
DAY_S = 86_400
NAN = float("nan")

# The events log comes from an external system and has no declared schema.
EVENTS_SCHEMA = {
    "user_id": "bigint",
    "ts": "timestamp_ntz",
    "event_type": "string",
    "value": "double",
}
TEST_TABLE_SCHEMAS = TABLE_SCHEMAS | {"events": EVENTS_SCHEMA}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(12,2)": pa.decimal128(12, 2),
}

# Synthetic spreadsheet cells, deliberately corrupted for the tests.
BAD_CELLS = (
    "",
    "  ",
    "n/a",
    "#REF!",
    "3,50",
    "1.2E+5",
    "１２",
    "12 ",
    "7\n",
    "9" * 19,
    "2024-02-30",
    "13",
    None,
)


def days_ago(days: int) -> dt.date:
    return TODAY - dt.timedelta(days=days)


def utc_timestamp(day: dt.date, seconds: float = 0) -> dt.datetime:
    return dt.datetime.combine(day, dt.time(), dt.UTC) + dt.timedelta(seconds=seconds)


def make_arrow_table(table_name: str, rows: list[dict | tuple]) -> pa.Table:
    """Build the named Arrow table. Dict rows may omit null columns, and decimals may be strings or integers."""
    columns = TEST_TABLE_SCHEMAS[table_name]
    records = [
        row if isinstance(row, dict) else dict(zip(columns, row)) for row in rows
    ]
    for column in (
        column for column, dtype in columns.items() if dtype.startswith("decimal")
    ):
        records = [
            row | {column: None if row.get(column) is None else Decimal(row[column])}
            for row in records
        ]
    return pa.Table.from_pylist(
        records,
        pa.schema({column: _ARROW_TYPES[dtype] for column, dtype in columns.items()}),
    )


def make_df(
    spark: SparkSession, table_name: str, rows: list[dict | tuple]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def write_tables(folder: Path, **tables: list[dict | tuple]) -> str:
    """Append one Parquet file to each named table in ``folder`` and return the path for use as a job's ``data_dir``."""
    for table_name, rows in tables.items():
        table_dir = folder / f"{table_name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            make_arrow_table(table_name, rows),
            table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
        )
    return str(folder)


def make_line(
    customer: int | None = 1, age: int | None = 0, product: int | None = 1, **columns
) -> dict:
    """Build an invoice line dated ``age`` days before ``TODAY``. By default, each day has its own invoice number."""
    day = days_ago(age or 0)
    key_columns = {
        "customer_id": customer,
        "product_id": product,
        "invoice_date": None if age is None else day,
    }
    defaults = {
        "invoice": day.toordinal(),
        "posting_month": day.month,
        "posted_at": utc_timestamp(day),
    }
    return key_columns | defaults | {"quantity": 1, "price": 10} | columns


def make_ledger(*lines: dict, first_id: int = 1) -> list[dict]:
    """Return the lines with sequential ``line_id`` values starting at ``first_id``."""
    return [{"line_id": line_id} | row for line_id, row in enumerate(lines, first_id)]


def make_export_row(row_id: int, line_id: int | None = 1, **overrides) -> dict:
    """Build a spreadsheet row from valid defaults and the given cell overrides."""
    defaults = {
        "invoice": "7",
        "customer_id": "1",
        "product_id": "2",
        "invoice_date": "2024-03-05",
        "posting_month": "3",
    }
    return (
        {"row_id": row_id, "file_name": "sheet.csv", "line_id": line_id}
        | defaults
        | overrides
    )


def make_edge_case_tables(seed: int = 7) -> dict[str, list[dict | tuple]]:
    """Generate all tables with nulls, duplicates, ties, boundary values and hot keys covering a third of the rows."""
    rng = random.Random(seed)

    def maybe_null(value):
        return None if rng.random() < 0.08 else value

    def sample_skewed_key(upper_bound: int) -> int:
        return 0 if rng.random() < 1 / 3 else rng.randrange(-2, upper_bound)

    def sample_amount() -> Decimal | None:
        return maybe_null(
            Decimal(rng.choice([0, 5, 1000, -1000, rng.randrange(-5000, 90000)])) / 100
        )

    def sample_score() -> float | None:
        return rng.choice([None, NAN, 0.7, 1.3, -0.4, 0.69, 1.0, 1.31, 4.5])

    def sample_event() -> tuple:
        event_time = dt.datetime(2024, 1, 1) + dt.timedelta(
            hours=47 * rng.randrange(90), microseconds=rng.randrange(2)
        )
        value = rng.choice([None, NAN, float("inf"), -3.0, 0.07, 41.3, 977.0])
        return (
            maybe_null(sample_skewed_key(25)),
            maybe_null(event_time),
            maybe_null(rng.choice([*["purchase"] * 5, "Purchase"])),
            value,
        )

    def with_duplicates(rows: list) -> list:
        rows = rows + rng.choices(rows, k=len(rows) // 8)
        return rng.sample(rows, len(rows))

    ages = [
        -3,
        0,
        1,
        30,
        31,
        60,
        119,
        120,
        121,
        122,
        123,
        180,
        181,
        239,
        240,
        241,
        365,
        366,
        731,
        732,
        1000,
    ]
    lines = [
        make_line(
            maybe_null(sample_skewed_key(25)),
            maybe_null(age := rng.choice(ages)),
            maybe_null(sample_skewed_key(30)),
            invoice=rng.choice([age, age, age + 1, 5000]),
            posting_month=rng.choice([days_ago(age).month, 12]),
            quantity=maybe_null(rng.choice([0, 1, 1, 2, 7, -3, 640])),
            kam_id=rng.choice([None, 1, 2]),
            posted_at=utc_timestamp(
                days_ago(age - rng.choice([0, 0, 1, 200])), rng.choice([0, DAY_S - 1])
            ),
            **{
                column: sample_amount()
                for column in ("price", "cost", "margin", "unit_price")
            },
        )
        for _ in range(420)
    ]
    lines += [
        make_line(100, 5, 100, quantity=None, price=None),
        make_line(101, 200, 0),
        make_line(101, 200, 1),
    ]

    export_rows = [
        make_export_row(
            row_id,
            maybe_null(rng.choice([1, 2, row_id, 9000 + row_id // 3])),
            price=f" {row_id}.5 ",
        )
        | {"file_name": f"sheet_{sample_skewed_key(2)}.csv"}
        | {
            rng.choice(list(LINE_CONTENT_SCHEMA)): rng.choice(
                [*BAD_CELLS, *"123456789"]
            )
        }
        for row_id in range(90)
    ]
    customer_months = [
        (
            customer_id,
            month_end,
            month_end.year,
            (month_end.month + 2) // 3,
            month_end.month,
            maybe_null("A"),
            maybe_null(rng.randrange(2)),
        )
        + (
            rng.choice([0, sample_amount()]),
            maybe_null(rng.randrange(9)),
            sample_amount(),
        )
        for customer_id in range(8)
        for month_index in range(customer_id * 3, 30)
        if rng.random() < 0.9
        and (
            month_end := dt.date(2019 + month_index // 12, month_index % 12 + 1, 1)
            - dt.timedelta(days=1)
        )
    ]
    rating_times = [
        int(utc_timestamp(days_ago(age), seconds).timestamp())
        for age in (*ages, 151, 152, 183, 184)
        for seconds in (0, 1)
    ]
    served_times = [
        utc_timestamp(days_ago(age), seconds)
        for age in (150, 151, 182)
        for seconds in (0, 0.5, 1)
    ]
    risk_requests = [
        (
            request_id,
            maybe_null(sample_skewed_key(40)),
            utc_timestamp(TODAY, request_id * 1800),
        )
        for request_id in range(60)
    ]
    customer_names = [None, "", ' "Müller",\n Söhne ']
    return {
        "invoice_lines": make_ledger(*with_duplicates(lines)),
        "customers": [
            (customer_id, rng.choice(customer_names))
            for customer_id in (*range(-1, 22), 100, 999)
        ],
        "products": [
            (product_id, maybe_null(f"product {product_id}"))
            for product_id in (*range(-1, 27), 999)
        ],
        "export_rows": with_duplicates(export_rows),
        "risk_table": [
            (row_id, maybe_null(sample_skewed_key(28)), sample_score())
            for row_id in rng.sample(range(99), 45)
        ],
        "risk_requests": with_duplicates(risk_requests),
        "customer_months": with_duplicates(customer_months),
        "ratings": with_duplicates(
            [
                (
                    sample_skewed_key(30),
                    sample_skewed_key(40),
                    rng.choice(rating_times),
                    rng.choice([1.0, 2.5, 3.3, 5.0]),
                )
                for _ in range(330)
            ]
            + [(500, 500, rating_times[0], 1.0)]
        ),
        "served_lists": with_duplicates(
            [
                (
                    sample_skewed_key(34),
                    sample_skewed_key(44),
                    sample_score(),
                    rng.choice(served_times),
                )
                for _ in range(260)
            ]
        ),
        "events": with_duplicates([sample_event() for _ in range(400)]),
        "customer_tenants": [
            (customer_id, ["north", "North", " north", ""][customer_id % 4])
            for customer_id in range(-2, 20)
        ]
        + [(100, "alone"), (999, "without sales")],
    }
