"""Physical plan checks: pushdown and pruning reach the scan, no nested-loop or Python stages."""

from compare import data_dir
from feedforge.plans import enrichment, feeds, words


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scans_read_only_needed_columns(spark):
    plan = _plan(feeds.first_account_per_customer(spark, data_dir("sf0.01")))
    assert "ReadSchema: struct<partition:int,offset:bigint,ts:timestamp,value:binary>" in plan


def test_no_nested_loops_or_python_in_batch_jobs(spark):
    folder = data_dir("sf0.01")
    for job in [
        enrichment.lookup_first_account,
        enrichment.enrich_customers_as_of_arrival,
        feeds.account_message_counts,
        words.word_count_request_sum,
    ]:
        plan = _plan(job(spark, folder))
        for bad in ["BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython"]:
            assert bad not in plan, (job.__name__, bad)


def test_first_per_key_aggregates_before_shuffle(spark):
    plan = _plan(feeds.first_account_per_customer(spark, data_dir("sf0.01")))
    assert "partial_min" in plan


def test_one_split_per_parsed_row(spark):
    df = feeds.parse_customer_records(spark, data_dir("sf0.01"))
    optimized = df._jdf.queryExecution().optimizedPlan().toString()
    assert optimized.count("split(") == 1
