"""Read and write invoice lines as CSV directories, with a header row in each file and empty fields for nulls."""

from pyspark.sql import DataFrame, SparkSession

from orderpulse.sources.schemas import TABLE_SCHEMAS, to_ddl

# Corrupt record column: the raw text of a record that does not match the schema, otherwise null.
RAW_RECORD_COLUMN = "raw_record"

CSV_OPTIONS = {"header": True, "nullValue": "", "timeZone": "UTC"}


def write_sales_files(lines_df: DataFrame, folder: str) -> None:
    """Write invoice lines to a new directory, one file per partition, without losing precision."""
    timestamp_format = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX"
    lines_df.select(*TABLE_SCHEMAS["invoice_lines"]).write.options(**CSV_OPTIONS).csv(
        str(folder), timestampFormat=timestamp_format
    )


def read_sales_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read CSV files with the declared schema. A header mismatch fails the read; malformed records keep their raw text."""
    schema = to_ddl({**TABLE_SCHEMAS["invoice_lines"], RAW_RECORD_COLUMN: "string"})
    reader = spark.read.options(**CSV_OPTIONS)
    return reader.csv(
        str(folder),
        schema,
        enforceSchema=False,
        columnNameOfCorruptRecord=RAW_RECORD_COLUMN,
    )
