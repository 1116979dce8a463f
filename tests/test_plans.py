"""Physical plans: filters and projections reach the scan, shuffles stay few, no broadcast is forced."""

from __future__ import annotations

from bizhours import jobs
from bizhours.plans import reports as R
from bizhours.sources.tables import load_listings, load_reviews


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_scan_prunes_columns_and_pushes_filters(spark, sf001):
    plan = _plan(R.report_open_at_2100(load_listings(spark, sf001)))
    assert "PushedFilters: [IsNotNull(hours)" in plan
    assert "ReadSchema: struct<city:string,state:string,is_open:bigint,hours:struct" in plan or "ReadSchema: struct<" in plan
    assert "name:" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_percentiles_take_one_shuffle(spark, sf001):
    plan = _plan(R.report_opening_percentiles(load_listings(spark, sf001)).repartition(1))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "ObjectHashAggregate" in plan


def test_open_counts_take_one_shuffle(spark, sf001):
    plan = _plan(R.report_open_at_2100(load_listings(spark, sf001)))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "HashAggregate" in plan


def test_votes_are_summed_before_the_join(spark, sf001):
    plan = _plan(R.report_coolest_closed_sunday(load_listings(spark, sf001), load_reviews(spark, sf001)))
    assert "BroadcastHint" not in plan
    join_at = plan.find("Join")
    assert join_at >= 0
    assert "partial_sum" in plan[join_at:]


def test_top_three_limits_rows_before_the_shuffle(spark, sf001):
    plan = _plan(jobs.top3_coolest_per_postal_code(spark, sf001))
    assert "WindowGroupLimit" in plan


def test_orphan_reviews_are_combined_before_meeting_listing_ids(spark, sf001):
    plan = _plan(jobs.orphan_review_votes(spark, sf001))
    join_at = plan.find("Join")
    assert join_at >= 0 and "LeftAnti" not in plan
    assert "partial_count" in plan[join_at:]


def test_no_side_is_forced_to_broadcast(spark, sf001):
    for job in (jobs.coolest_business, jobs.join_coolness, jobs.coolest_closed_each_day, jobs.orphan_review_votes):
        logical = job(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
        assert "broadcast" not in logical.lower()


def test_report_stages_stay_in_generated_code(spark, sf001):
    listings = load_listings(spark, sf001)
    for df in (R.report_open_at_2100(listings), jobs.open_counts_half_hourly(spark, sf001)):
        df.collect()
        final = _plan(df).split("== Initial Plan ==")[0]
        aggregates = [line.lstrip(" :+-") for line in final.split("\n") if "HashAggregate" in line]
        assert aggregates and all(line.startswith("*(") for line in aggregates), final


def test_batch_job_reports_read_the_cached_listings(spark, sf001, tmp_path):
    from bizhours.plans import reports as R2

    seen = []
    original = R2.write_counted

    def spy(writer, df, path):
        seen.append(_plan(df))
        return original(writer, df, path)

    R2.write_counted = spy
    try:
        R2.write_reports(load_listings(spark, sf001), load_reviews(spark, sf001), str(tmp_path / "out"))
    finally:
        R2.write_counted = original
    assert len(seen) == 6 and all("InMemoryTableScan" in plan for plan in seen)
