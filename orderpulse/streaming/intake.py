"""Streaming jobs that deduplicate export rows and risk requests so that each is processed exactly once."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderpulse.functions.dates import utc_date, utc_hour
from orderpulse.functions.numeric import sum_money
from orderpulse.operators import exports, stored_risk
from orderpulse.sources.file_ranges import SortedLookupTable
from orderpulse.sources.tables import OutputFolder
from orderpulse.streaming.job import StreamJob


class ExportIngest(StreamJob):
    """Appends parsed spreadsheet rows to ``accepted_arrivals`` and raw invalid rows to ``rejected_arrivals``.

    State holds only the row IDs seen so far.
    """

    name = "export_ingest"

    def changes(self, raw_df: DataFrame) -> DataFrame:
        return exports.parse_export(raw_df.dropDuplicates(["row_id"]))

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.output.table("accepted_arrivals").append(
            exports.accepted_rows(batch_df), batch_id
        )
        self.output.table("rejected_arrivals").append(
            exports.rejected_rows(batch_df), batch_id
        )

    def result(self) -> DataFrame:
        """Compute control totals per source file from the accepted and rejected tables."""
        accepted_df = self.output.read("accepted_arrivals").select("file_name", "price")
        rejected_df = self.output.read("rejected_arrivals").select(
            "file_name", "bad_column"
        )
        grouped_by_file = accepted_df.unionByName(
            rejected_df, allowMissingColumns=True
        ).groupBy("file_name")
        return grouped_by_file.agg(
            F.count_if(F.col("bad_column").isNull()).alias("accepted_rows"),
            F.count("bad_column").alias("rejected_rows"),
            sum_money("price").alias("accepted_price"),
        )


class RiskLookupStream(StreamJob):
    """Looks up risk requests in a startup snapshot of the risk table and appends the results to ``answers``.

    Scores are sorted once, so for a large table each micro-batch reads only the files and pages of its customers.
    """

    name = "risk_answers"

    def __init__(self, output: OutputFolder, risk_table: DataFrame):
        super().__init__(output)
        self.scores = SortedLookupTable(
            stored_risk.deduplicate_risk_scores(risk_table), "customer_number"
        )

    def changes(self, requests: DataFrame) -> DataFrame:
        return requests.dropDuplicates(["request_id"])

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        scores = self.scores.covering(stored_risk.extract_lookup_keys(batch_df))
        self.output.table("answers").append(
            stored_risk.with_stored_risk(batch_df, scores), batch_id
        )

    def result(self) -> DataFrame:
        """Count answered requests by UTC date, hour and risk band."""
        requested_at = F.col("requested_at")
        time_columns = [
            utc_date(requested_at).alias("request_date"),
            utc_hour(requested_at).alias("request_hour"),
        ]
        return (
            self.output.read("answers")
            .groupBy(*time_columns, "band")
            .agg(F.count("*").alias("request_count"))
        )
