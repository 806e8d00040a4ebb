"""Physical plans: filters and columns reach the scan, no Python evaluation, no Cartesian products."""

from __future__ import annotations

import pytest

from lodgeflow.plans import jobs

BATCH_JOBS = [
    "build_fact_bookings", "build_dim_apartments", "avg_listing_price_weekly", "occupancy_rate_monthly",
    "repeat_customer_rate", "flag_repeat_bookings", "total_bookings_per_user_weekly", "avg_booking_duration_monthly",
    "repeat_customer_rate_overall", "occupancy_rate_calendar", "most_popular_locations_weekly",
    "top_performing_listings_weekly", "top_performing_listings_weekly_usd", "standardize_prices",
    "build_analytical_dataset", "listing_engagement_summary", "pivot_attributes", "check_not_null",
    "check_type_bounds", "distinct_bookings", "approx_distinct_viewers_per_listing",
    "forecast_monthly_occupancy", "forecast_weekly_demand_by_location",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_no_python_or_cartesian(spark, data_dir, name):
    plan = _plan(getattr(jobs, name)(spark, str(data_dir / "sf0.001")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "FlatMapGroupsInPandas", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_confirmed_filter_and_columns_reach_the_scan(spark, data_dir):
    df = jobs.occupancy_rate_monthly(spark, str(data_dir / "sf0.001"))
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(booking_status), EqualTo(booking_status,confirmed)]" in plan
    assert "ReadSchema: struct<apartment_id:bigint,checkin_date:string,checkout_date:string,booking_status:string>" in plan


@pytest.mark.parametrize("name", ["most_popular_locations_weekly", "top_performing_listings_weekly"])
def test_weekly_top_k_limits_before_the_shuffle(spark, data_dir, name):
    df = getattr(jobs, name)(spark, str(data_dir / "sf0.001"))
    assert "WindowGroupLimit" in df._jdf.queryExecution().sparkPlan().toString()


def test_lookup_is_broadcast_only_within_its_bound(spark):
    from lodgeflow.functions.sizing import broadcast_if_small

    big = spark.range(0, 1000).withColumnRenamed("id", "k")
    small = spark.range(0, 10).withColumnRenamed("id", "k")
    with_small = big.join(broadcast_if_small(small, max_rows=10), "k")
    assert "BroadcastHashJoin" in _plan(with_small)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        over = big.join(broadcast_if_small(small, max_rows=9), "k")
        plan = _plan(over)
        assert "BroadcastHashJoin" not in plan and "SortMergeJoin" in plan
        assert over.count() == 10
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.enabled")


def test_role_filter_without_broadcast_matches_keys(spark):
    from lodgeflow.operators.governance import filter_rows_by_role

    rows = spark.createDataFrame(
        [(1, "CA"), (2, "NY"), (3, None), (4, "CA"), (4, "CA")], "id int, state string"
    )
    policy = spark.createDataFrame(
        [("east", "NY"), ("west", "CA"), ("west", "WA"), ("all", "*"), ("all", "CA")], "role string, value string"
    )
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        west = filter_rows_by_role(rows, policy, "west")
        assert "BroadcastNestedLoopJoin" not in _plan(west)
        assert sorted(r.id for r in west.collect()) == [1, 4, 4]
        assert sorted(r.id for r in filter_rows_by_role(rows, policy, "all").collect()) == [1, 2, 3, 4, 4]
        assert filter_rows_by_role(rows, policy, "nobody").count() == 0
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_pseudonyms_follow_the_session_secret(spark, data_dir):
    tables = str(data_dir / "sf0.001")
    with pytest.raises(ValueError, match="secret"):
        jobs.pseudonymize_bookings(spark, tables)
    # Both secrets are made up for the test.
    default = {r.booking_id: r.user_key for r in jobs.pseudonymize_bookings(spark, tables, secret="made-up").collect()}
    spark.conf.set(jobs.PSEUDONYM_SECRET_SETTING, "another-made-up-secret")
    try:
        other = {r.booking_id: r.user_key for r in jobs.pseudonymize_bookings(spark, tables).collect()}
        viewings = jobs.pseudonymize_viewings(spark, tables)
        booked_keys = {k for k in other.values() if k is not None}
        viewed_keys = {r.user_key for r in viewings.collect() if r.user_key is not None}
    finally:
        spark.conf.unset(jobs.PSEUDONYM_SECRET_SETTING)
    known = [b for b, k in default.items() if k is not None]
    assert known and all(default[b] != other[b] for b in known)
    assert booked_keys & viewed_keys


def test_daily_views_spread_over_tasks_as_rows_grow(spark):
    """A task groups a set number of viewings, whatever number of shuffle partitions the session has."""
    from lodgeflow.functions.sizing import GROUPED_ROWS_PER_TASK
    from lodgeflow.streaming.feeds import listing_views_daily

    # Viewings made up for the test: 1,000 listings, each viewed once by every one of its users, then one view sent again.
    rows = 2 * GROUPED_ROWS_PER_TASK
    viewings = spark.range(rows).selectExpr("id AS user_id", "id % 1000 AS apartment_id", "'2024-05-01 10:00:00' AS viewed_at")
    viewings = viewings.unionByName(viewings.where("user_id = 7"))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    try:
        daily = listing_views_daily(viewings)
        assert daily.rdd.getNumPartitions() == 3
        counts = {r.apartment_id: (r.views, r.viewers) for r in daily.collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    each = rows // 1000
    assert counts == {k: (each + (k == 7), each) for k in range(1000)}
