"""Physical plans keep the properties the jobs rely on at scale."""

from recordflow import jobs
from recordflow.operators import progress as pg
from recordflow.sources.tables import read_table


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def formatted(df):
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_ledger_filters_reach_the_scan(spark, sf_dir):
    pushed = [line for line in formatted(jobs.filter_errors(spark, sf_dir)).splitlines()
              if line.startswith("PushedFilters")]
    assert pushed and "EqualTo(run_id,3)" in pushed[0] and "EqualTo(source_key,BR)" in pushed[0]


def test_sample_cuts_each_task_before_the_shuffle(spark, sf_dir):
    plan = plan_of(jobs.sample_per_source(spark, sf_dir))
    # the per-source limit runs on both sides of the exchange, so a hot
    # source sends only its first offsets per task
    assert plan.count("WindowGroupLimit") == 2


def test_checkpoint_advance_broadcasts_checkpoints(spark, sf_dir):
    from recordflow.sources import feed

    pages = feed.feed_pages_for_progress(read_table(spark, sf_dir, "feed_pages"))
    done = pg.page_attempts(pages, read_table(spark, sf_dir, "delivery_outcomes"),
                            read_table(spark, sf_dir, "run_checkpoints"))
    plan = plan_of(done)
    assert "BroadcastNestedLoopJoin" not in plan
    assert "BroadcastHashJoin" in plan


def test_reports_aggregate_before_the_shuffle(spark, sf_dir):
    plan = plan_of(jobs.hourly_error_share(spark, sf_dir))
    assert "partial_count" in plan
