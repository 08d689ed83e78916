"""Check that every job with a reference SQL query matches it exactly on typical, edge-case and empty data."""

import pytest

from rowtide.functions.times import HOUR, instant
from rowtide.plans.catalog import jobs, result_sql
from tests.support import shop
from tests.support.tables import assert_same_rows, run_sql


@pytest.mark.parametrize("name", sorted(result_sql()))
def test_job_matches_reference_sql(spark, data_dir, name):
    expected = run_sql(data_dir, result_sql()[name])
    result_df = jobs()[name](spark, data_dir)
    assert result_df.columns == expected.column_names
    assert_same_rows(result_df, expected.to_pylist())


def test_offset_gaps_within_blocks_and_at_block_boundaries(spark, tmp_path):
    missing = {-64, -1, 63, 64, 127, 192, 300, 301, *range(384, 520)}
    offsets = [*(offset for offset in range(-130, 700) if offset not in missing), 2**62]
    messages = [
        {
            "topic": "t",
            "partition_no": 0,
            "msg_offset": offset,
            "msg_ts": instant("2025-09-01") + index * HOUR,
        }
        for index, offset in enumerate(offsets)
    ]
    data_dir = shop.write_data_dir(tmp_path, {"topic_messages": messages})
    expected = run_sql(data_dir, result_sql()["offset_gaps"]).to_pylist()
    assert len(expected) == 8
    assert_same_rows(jobs()["offset_gaps"](spark, data_dir), expected)


def test_every_reference_query_returns_rows(given_dir, odd_dir):
    for data_dir in (given_dir, odd_dir):
        assert [
            name
            for name, query in result_sql().items()
            if not run_sql(data_dir, query).num_rows
        ] == []
