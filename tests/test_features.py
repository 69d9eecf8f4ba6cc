"""Check behavioural features, the preference score and the implicit rating against manually calculated values."""

import math

import pytest
from orderpulse.plans.features import apply_load
from orderpulse.sources.stored import KeyedTable
from orderpulse.sources.tables import OutputFolder
from tests.comparing import collect_sorted
from tests.stopping import SimulatedCrash, stop
from tests.tables import days_ago, make_df, make_ledger, make_line


def test_incremental_load_recovers_from_partial_write_and_is_idempotent(
    spark, tmp_path, monkeypatch
):
    output = OutputFolder(spark, tmp_path)
    first_batch = make_df(spark, "invoice_lines", make_ledger(make_line(age=5)))
    late_batch = make_df(
        spark,
        "invoice_lines",
        make_ledger(
            make_line(age=5), make_line(age=5, invoice=2), make_line(age=9), first_id=2
        ),
    )
    apply_load(first_batch, 0, output)
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(KeyedTable, "upsert", stop)
        apply_load(late_batch, 1, output)

    expected = [(1, 1, days_ago(9), days_ago(5), 2, 3, 4, 4, 1)]
    assert collect_sorted(apply_load(late_batch, 1, output)) == expected
    assert (
        collect_sorted(apply_load(late_batch, 1, output))
        == collect_sorted(apply_load(first_batch, 0, output))
        == expected
    )
    with pytest.raises(ValueError, match="batch 5 cannot follow batch 1"):
        apply_load(first_batch, 5, output)
