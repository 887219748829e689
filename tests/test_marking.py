"""Check that filtering by row address selects exactly the rows that a join would."""

import pytest

from tests.builders import collect_sorted_rows
from undertone.operators import marking, skew
from undertone.sources.scratch import scratch_table


@pytest.mark.parametrize("broadcast_bytes", [0, skew.MAX_BROADCAST_BYTES])
def test_filter_by_row_address_selects_rows_across_files_and_blocks(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", broadcast_bytes)
    table_df = scratch_table(spark.range(0, 140_000, numPartitions=2))
    predicate = "id % 67 = 0 OR id IN (32767, 32768, 69999, 70000, 139999)"
    assert collect_sorted_rows(
        marking.filter_by_row_address(table_df, lambda df: df.filter(predicate))
    ) == collect_sorted_rows(table_df.filter(predicate))
