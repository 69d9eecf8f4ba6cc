"""Input table schemas and schema enforcement."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, IntegralType, NumericType

from orderpulse.functions.dates import TIME_TYPES, epoch_micros, utc_date
from orderpulse.sources.months import find_month_columns

MONEY_TYPE = "decimal(12,2)"

# Business columns of an invoice line, excluding ledger metadata columns.
LINE_CONTENT_SCHEMA = {
    "invoice": "bigint",
    "customer_id": "bigint",
    "product_id": "bigint",
    "invoice_date": "date",
    "posting_month": "int",
    "quantity": "int",
    "price": MONEY_TYPE,
    "cost": MONEY_TYPE,
    "margin": MONEY_TYPE,
    "unit_price": MONEY_TYPE,
    "kam_id": "bigint",
}

TABLE_SCHEMAS = {
    "invoice_lines": {
        "line_id": "bigint",
        **LINE_CONTENT_SCHEMA,
        "posted_at": "timestamp",
    },
    "customers": {"customer_id": "bigint", "customer_name": "string"},
    "customer_tenants": {"customer_id": "bigint", "tenant": "string"},
    "products": {"product_id": "bigint", "product_name": "string"},
    "export_rows": {
        "row_id": "bigint",
        "file_name": "string",
        "line_id": "bigint",
        **dict.fromkeys(LINE_CONTENT_SCHEMA, "string"),
    },
    "risk_table": {"entry_id": "bigint", "customer_number": "bigint", "risk": "double"},
    "risk_requests": {
        "request_id": "bigint",
        "customer_id": "bigint",
        "requested_at": "timestamp",
    },
    "customer_months": {
        "customer_id": "bigint",
        "date_to_check": "date",
        "panel_year": "int",
        "panel_quarter": "int",
        "panel_month": "int",
        "customer_sales_category": "string",
        "risk": "int",
        "price": MONEY_TYPE,
        "quantity": "int",
        "margin": MONEY_TYPE,
    },
    "ratings": {
        "user_id": "bigint",
        "item_id": "bigint",
        "epoch_s": "bigint",
        "rating": "double",
    },
    "served_lists": {
        "user_id": "bigint",
        "item_id": "bigint",
        "prediction": "double",
        "served_at": "timestamp",
    },
}

RATING_COLUMNS = tuple(TABLE_SCHEMAS["ratings"])

# Columns that may be missing unless a job explicitly requires them.
OPTIONAL_COLUMNS = {
    "invoice_lines": {"posted_at"},
    "customer_months": {"customer_sales_category", "risk"},
}

# Identifier columns, which may be either strings or integers.
IDENTIFIER_COLUMNS = {
    "invoice",
    "customer_id",
    "customer_number",
    "product_id",
    "kam_id",
    "user_id",
    "item_id",
}


class SchemaError(ValueError):
    """Raised when an input column is missing or its type is incompatible with the declared type."""


def to_ddl(columns: Mapping[str, str]) -> str:
    """Format the columns as a DDL schema string for Spark readers."""
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())


def apply_column_mapping(
    df: DataFrame, table: str, mapping: Mapping[str, str]
) -> DataFrame:
    """Rename columns to their declared names. ``mapping`` maps declared names to source column names."""
    if not mapping:
        return df
    if missing := [source for source in mapping.values() if source not in df.columns]:
        raise SchemaError(
            f"{table}: {'; '.join(f'{name} is missing' for name in missing)}"
        )
    unmapped_columns = [
        df[f"`{name}`"]
        for name in df.columns
        if name not in {*mapping, *mapping.values()}
    ]
    return df.select(
        *(df[f"`{source}`"].alias(name) for name, source in mapping.items()),
        *unmapped_columns,
    )


def enforce_schema(
    df: DataFrame, table: str, required_columns: Sequence[str] = ()
) -> DataFrame:
    """Validate ``df`` against the schema of ``table`` and cast compatible types. Extra columns are allowed.

    With ``required_columns``, only those are validated and returned, along with any month partition column
    derived from them. Narrower numeric types are upcast; wider integers and decimals, and string IDs,
    are left unchanged. Timestamps are interpreted in UTC.
    """
    actual_types = {field.name: field.dataType for field in df.schema}
    missing_optional = OPTIONAL_COLUMNS.get(table, set()) - actual_types.keys()
    casts, errors = {}, []
    for name in required_columns or [
        name for name in TABLE_SCHEMAS[table] if name not in missing_optional
    ]:
        expected_type = TABLE_SCHEMAS[table][name]
        if name not in actual_types:
            errors.append(f"{name} is missing")
        elif actual_types[name].simpleString() != expected_type:
            casts[name] = _cast_if_compatible(name, actual_types[name], expected_type)
            if casts[name] is None:
                errors.append(
                    f"{name} is {actual_types[name].simpleString()}, not {expected_type}"
                )
    if errors:
        raise SchemaError(f"{table}: {'; '.join(errors)}")
    df = df.withColumns(casts) if casts else df
    return (
        df.select(*required_columns, *find_month_columns(df, required_columns))
        if required_columns
        else df
    )


def _cast_if_compatible(name: str, actual: DataType, expected: str) -> Column | None:
    column = F.col(name)
    type_name = actual.simpleString()
    if type_name == "string":
        return (
            column
            if name in IDENTIFIER_COLUMNS
            else column.cast("date") if expected == "date" else None
        )
    if type_name in TIME_TYPES and expected in TIME_TYPES:
        timestamp = F.timestamp_micros(epoch_micros(column, type_name))
        return utc_date(timestamp) if expected == "date" else timestamp
    if expected in ("int", "bigint") and isinstance(actual, IntegralType):
        return column if type_name == "bigint" else column.cast(expected)
    if (
        expected == MONEY_TYPE
        and isinstance(actual, DecimalType)
        and (actual.scale > 2 or actual.precision - actual.scale > 10)
    ):
        return column
    return (
        column.cast(expected)
        if expected in (MONEY_TYPE, "double") and isinstance(actual, NumericType)
        else None
    )
