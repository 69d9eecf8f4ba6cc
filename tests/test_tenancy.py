"""Each tenant's results use only its own sales, can be recomputed independently, and are served without a full scan."""

import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F

from orderpulse.models.tenancy import SCORES, TenantResults
from orderpulse.sources.skipping import PAGE_ROWS
from orderpulse.sources.tables import OutputFolder
from tests.comparing import collect_sorted
from tests.reading import measured_reads


def test_customer_lookup_reads_at_most_one_page(spark, tmp_path):
    tenant_col = F.when(F.col("id") % 2 == 0, "a/b").otherwise("").alias("tenant")
    results = TenantResults(OutputFolder(spark, tmp_path))
    scores_df = spark.range(200_000).select(
        tenant_col, F.col("id").alias("customer_id"), F.sqrt("id").alias("risk")
    )
    results.publish(SCORES, scores_df)
    with measured_reads(spark) as reads:
        assert results.risk_of("a/b", 90_000) == 300
    assert 0 < reads.file_rows <= PAGE_ROWS
    assert results.risk_of("", 90_000) is None
    assert collect_sorted(results.customers_below("", 2), "customer_id") == [(1,), (3,)]
