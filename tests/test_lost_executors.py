"""Tests that jobs tolerate executor loss and do not depend on executor-local data."""

import pytest

from rowtide.plans.catalog import jobs, result_sql
from rowtide.sources import folders
from tests.support.tables import assert_same_rows, run_sql


def simulate_executor_loss(spark):
    """Discard all shuffle output and cached blocks, as Spark does when an executor is lost."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in spark._jsc.getPersistentRDDs():
        spark_env.blockManager().master().removeRdd(rdd_id, True)


@pytest.mark.parametrize(
    "name",
    [
        "bad_transaction_impact",
        "late_changes",
        "link_customer_accounts",
        "load_source_tables",
        "stream_change_counts",
        "stream_order_sessions",
    ],
)
def test_result_is_unchanged_by_executor_loss_before_every_write(
    spark, odd_dir, monkeypatch, name
):
    original_write = folders.write_parquet
    simulated_losses = []

    def write_after_executor_loss(*args, **kwargs):
        simulated_losses.append(simulate_executor_loss(spark))
        original_write(*args, **kwargs)

    monkeypatch.setattr(folders, "write_parquet", write_after_executor_loss)
    result_df = jobs()[name](spark, odd_dir)
    expected = run_sql(odd_dir, result_sql()[name]).to_pylist()
    assert simulated_losses
    for _ in range(2):
        simulate_executor_loss(spark)
        assert_same_rows(result_df, expected)
