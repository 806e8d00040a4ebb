"""Named jobs over a folder of source tables.

Each job takes ``(spark, tables_dir)``, reads the Parquet tables it needs from
``tables_dir`` (``<tables_dir>/<name>.parquet``) with their declared schemas,
composes library operators, and returns the result as a lazy DataFrame.  Jobs
that write tables put them in a fresh folder under the cluster's shared folder
and return what they read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgeflow.operators import (
    attributes,
    curate,
    engagement,
    governance,
    integrity,
    listings,
    metrics,
    nights,
    pricing,
    reports,
)
from lodgeflow.session import new_run_dir
from lodgeflow.sources import schemas
from lodgeflow.sources.tables import conform_to_schema, read_table, table_path, write_parquet

# Session setting that holds the secret for keyed user pseudonyms.  Like any setting,
# it is visible in the application's configuration and plans.
PSEUDONYM_SECRET_SETTING = "spark.lodgeflow.pseudonym.secret"


def _fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    return curate.build_fact_bookings(read_table(spark, tables_dir, "bookings"))


def _listing_tables(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, tables_dir, "apartments"), read_table(spark, tables_dir, "apartment_attributes")


def _dim_apartments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return curate.build_dim_apartments(*_listing_tables(spark, tables_dir))


# Curated star schema.


def build_fact_bookings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _fact(spark, tables_dir)


def curate_bookings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return curate.curate_bookings(read_table(spark, tables_dir, "bookings"))


def build_dim_apartments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _dim_apartments(spark, tables_dir)


def build_dim_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return curate.build_dim_users(read_table(spark, tables_dir, "user_viewing"))


def join_listing_attributes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return curate.join_listing_attributes(
        read_table(spark, tables_dir, "apartments"),
        read_table(spark, tables_dir, "apartment_attributes"),
    )


def filter_active_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return curate.filter_active_listings(_dim_apartments(spark, tables_dir))


def filter_confirmed_bookings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return curate.filter_confirmed_bookings(_fact(spark, tables_dir))


# Metrics.


def avg_listing_price_weekly(spark: SparkSession, tables_dir: str) -> DataFrame:
    listed = curate.weigh_listings(*_listing_tables(spark, tables_dir))
    return metrics.avg_listing_price_weekly(listed, F.col("dimension_rows"))


def read_metric_latest_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.latest_first(avg_listing_price_weekly(spark, tables_dir))


def occupancy_rate_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.occupancy_rate_monthly(_fact(spark, tables_dir))


def repeat_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.repeat_customers(_fact(spark, tables_dir))


def flag_repeat_bookings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.flag_repeat_bookings(_fact(spark, tables_dir))


def repeat_customer_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.repeat_customer_rate(_fact(spark, tables_dir))


def total_bookings_per_user_weekly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.total_bookings_per_user_weekly(_fact(spark, tables_dir))


def avg_booking_duration_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.avg_booking_duration_monthly(_fact(spark, tables_dir))


def repeat_customer_rate_overall(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.repeat_customer_rate_overall(_fact(spark, tables_dir))


def customer_retention_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.customer_retention_monthly(_fact(spark, tables_dir))


def occupancy_rate_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.occupancy_rate_calendar(_fact(spark, tables_dir))


def occupancy_rate_calendar_usd_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pricing.occupancy_rate_calendar_usd_revenue(
        read_table(spark, tables_dir, "bookings"), read_table(spark, tables_dir, "currency_rates")
    )


def find_double_bookings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return nights.find_double_bookings(_fact(spark, tables_dir))


def most_popular_locations_weekly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.most_popular_locations_weekly(
        _fact(spark, tables_dir), curate.listing_locations(*_listing_tables(spark, tables_dir))
    )


def top_performing_listings_weekly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.top_performing_listings_weekly(_fact(spark, tables_dir))


def avg_listing_price_weekly_usd(spark: SparkSession, tables_dir: str) -> DataFrame:
    listed = curate.weigh_listings(*_listing_tables(spark, tables_dir))
    return pricing.avg_listing_price_weekly_usd(
        listed, read_table(spark, tables_dir, "currency_rates"), F.col("dimension_rows")
    )


def top_performing_listings_weekly_usd(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pricing.top_performing_listings_weekly_usd(
        _fact(spark, tables_dir), read_table(spark, tables_dir, "currency_rates")
    )


def standardize_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pricing.standardize_prices(
        read_table(spark, tables_dir, "bookings"), read_table(spark, tables_dir, "currency_rates")
    )


def clean_bookings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pricing.clean_bookings(
        read_table(spark, tables_dir, "bookings"), read_table(spark, tables_dir, "currency_rates")
    )


def avg_booking_price_per_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pricing.avg_booking_price_per_listing(_fact(spark, tables_dir))


# Engagement.


def build_analytical_dataset(spark: SparkSession, tables_dir: str) -> DataFrame:
    return engagement.build_analytical_dataset(
        _fact(spark, tables_dir),
        read_table(spark, tables_dir, "apartments"),
        read_table(spark, tables_dir, "apartment_attributes"),
        read_table(spark, tables_dir, "user_viewing"),
    )


def listing_engagement_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return engagement.listing_engagement_summary(
        read_table(spark, tables_dir, "user_viewing"), read_table(spark, tables_dir, "bookings")
    )


def view_to_booking_conversion_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return engagement.view_to_booking_conversion_monthly(
        read_table(spark, tables_dir, "user_viewing"), read_table(spark, tables_dir, "bookings")
    )


def cancellation_rate_weekly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.cancellation_rate_weekly(read_table(spark, tables_dir, "bookings"))


def location_report_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.location_report_monthly(
        read_table(spark, tables_dir, "bookings"),
        reports.listing_places(*_listing_tables(spark, tables_dir)),
        read_table(spark, tables_dir, "currency_rates"),
    )


def bookings_by_call_to_action_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.bookings_by_call_to_action_monthly(
        read_table(spark, tables_dir, "bookings"),
        read_table(spark, tables_dir, "user_viewing"),
        read_table(spark, tables_dir, "currency_rates"),
    )


def approx_distinct_viewers_per_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return engagement.approx_distinct_viewers_per_listing(read_table(spark, tables_dir, "user_viewing"))


def approx_repeat_customer_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return engagement.approx_repeat_customer_rate(_fact(spark, tables_dir))


# Attributes.


def pivot_attributes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return attributes.pivot_attributes(read_table(spark, tables_dir, "attribute_pairs"))


def build_dim_apartments_from_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return attributes.build_dim_apartments_from_pairs(
        read_table(spark, tables_dir, "apartments"), read_table(spark, tables_dir, "attribute_pairs")
    )


# Integrity checks.


def check_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    return integrity.union_reports(
        [
            integrity.check_not_null(read_table(spark, tables_dir, t), t, cols)
            for t, cols in integrity.REQUIRED_COLUMNS.items()
        ]
    )


def check_type_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return integrity.union_reports(
        [
            integrity.check_type_bounds(read_table(spark, tables_dir, t), t, bounds)
            for t, bounds in integrity.TYPE_BOUNDS.items()
        ]
    )


def check_primary_key_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return integrity.check_primary_key(read_table(spark, tables_dir, "apartments"), ["id"])


def check_primary_key_bookings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return integrity.check_primary_key(read_table(spark, tables_dir, "bookings"), ["booking_id"])


def check_primary_key_viewings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return integrity.check_primary_key(
        read_table(spark, tables_dir, "user_viewing"), ["user_id", "apartment_id"]
    )


def check_primary_key_attribute_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return integrity.check_primary_key(
        read_table(spark, tables_dir, "attribute_pairs"), ["apartment_id", "attribute_key"]
    )


def _orphans(spark: SparkSession, tables_dir: str, child: str, key: str) -> DataFrame:
    return integrity.check_foreign_key(
        read_table(spark, tables_dir, child), read_table(spark, tables_dir, "apartments"), key, "id"
    )


def check_foreign_key_bookings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _orphans(spark, tables_dir, "bookings", "apartment_id")


def check_foreign_key_viewings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _orphans(spark, tables_dir, "user_viewing", "apartment_id")


def check_foreign_key_attributes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _orphans(spark, tables_dir, "apartment_attributes", "id")


def check_foreign_key_attribute_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _orphans(spark, tables_dir, "attribute_pairs", "apartment_id")


def distinct_bookings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return integrity.distinct_rows(read_table(spark, tables_dir, "bookings"))


def quarantine_bad_bookings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate bookings, write good rows to the curated input and bad ones to quarantine, and report each row."""
    from lodgeflow.plans.layers import quarantine_bookings

    valid, quarantined = quarantine_bookings(
        read_table(spark, tables_dir, "bookings"),
        read_table(spark, tables_dir, "apartments"),
        f"{new_run_dir(spark, 'quarantine')}/bookings_checked",
    )
    return valid.selectExpr("booking_id", "true AS is_valid", "CAST(NULL AS STRING) AS reason").unionByName(
        quarantined.selectExpr("booking_id", "false AS is_valid", "reason")
    )


# Governance.


def _pseudonym_secret(spark: SparkSession, given: str | None) -> str:
    secret = given or spark.conf.get(PSEUDONYM_SECRET_SETTING, None)
    if not secret:
        raise ValueError(f"pseudonyms need a secret: set {PSEUDONYM_SECRET_SETTING}")
    return secret


def pseudonymize_bookings(spark: SparkSession, tables_dir: str, *, secret: str | None = None) -> DataFrame:
    """Bookings with ``user_id`` replaced by its keyed hash ``user_key``, under ``secret`` or the session's."""
    return governance.pseudonymize_users(
        read_table(spark, tables_dir, "bookings"), _pseudonym_secret(spark, secret)
    )


def pseudonymize_viewings(spark: SparkSession, tables_dir: str, *, secret: str | None = None) -> DataFrame:
    """Viewings with ``user_id`` replaced by the same keyed hash as bookings, so the two still join by user."""
    return governance.pseudonymize_users(
        read_table(spark, tables_dir, "user_viewing"), _pseudonym_secret(spark, secret)
    )


def filter_rows_by_role(spark: SparkSession, tables_dir: str, *, role: str) -> DataFrame:
    """The listing dimension as ``role`` may see it."""
    return governance.filter_rows_by_role(
        _dim_apartments(spark, tables_dir), read_table(spark, tables_dir, "access_policy"), role
    )


# Listing upkeep.


def _deleted_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return listings.deleted_listing_ids(read_table(spark, tables_dir, "apartments"))


def cascade_delete_viewings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the viewings left after deleting inactive listings to a new location and read them back."""
    out = f"{new_run_dir(spark, 'cascade')}/user_viewing"
    kept = listings.cascade_delete(
        read_table(spark, tables_dir, "user_viewing"), _deleted_ids(spark, tables_dir), "apartment_id"
    )
    write_parquet(kept, out)
    return spark.read.parquet(out)


def cascade_delete_attributes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the key/value attributes left after deleting inactive listings to a new location and read them back."""
    out = f"{new_run_dir(spark, 'cascade')}/attribute_pairs"
    kept = listings.cascade_delete(
        read_table(spark, tables_dir, "attribute_pairs"), _deleted_ids(spark, tables_dir), "apartment_id"
    )
    write_parquet(kept, out)
    return spark.read.parquet(out)


def assign_listing_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return listings.assign_listing_ids(
        read_table(spark, tables_dir, "listing_submissions"), read_table(spark, tables_dir, "apartments")
    )


def apply_defaults(spark: SparkSession, tables_dir: str, *, load_time: dt.datetime) -> DataFrame:
    """Listing submissions with the columns they omit, stamped ``load_time``."""
    return listings.apply_defaults(read_table(spark, tables_dir, "listing_submissions"), load_time)


def admit_listing_submissions(spark: SparkSession, tables_dir: str, *, load_time: dt.datetime) -> DataFrame:
    """Append all submissions, stamped ``load_time``, to the listings table, and return the rows appended."""
    from lodgeflow.plans import operational, snapshots

    root = new_run_dir(spark, "operational")
    snapshots.start(spark, root, {"apartments": table_path(tables_dir, "apartments")})
    operational.append_listings(read_table(spark, tables_dir, "listing_submissions"), root, "submissions", load_time)
    return conform_to_schema(spark.read.parquet(snapshots.latest(spark, root).folders("apartments")[-1]), schemas.APARTMENTS)


def build_listing_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load all listing rows into a new history and return it."""
    from lodgeflow.plans.listing_history import load_listing_versions, read_listing_history

    root = new_run_dir(spark, "listings")
    load_listing_versions(read_table(spark, tables_dir, "apartments"), root, "snapshot")
    return read_listing_history(spark, root)


def upsert_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the listing snapshot into an empty curated listing table and return the table."""
    from lodgeflow.plans.listing_store import current_listings, merge_listing_batch

    store = f"{new_run_dir(spark, 'listings')}/listing_versions"
    merge_listing_batch(read_table(spark, tables_dir, "apartments"), store, batch_id="snapshot")
    return current_listings(spark, store)


# Warehouse loads.


def load_raw_layer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Copy the operational tables into a fresh raw layer and report rows written."""
    from lodgeflow.plans.layers import load_raw_layer as load, parquet_sources

    return load(spark, parquet_sources(spark, tables_dir), f"{new_run_dir(spark, 'warehouse')}/raw")


def load_curated_layer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load a fresh raw layer, build the curated star schema from it, and report the curated rows written."""
    from lodgeflow.plans.layers import load_curated_layer as load, load_raw_layer as load_raw, parquet_sources

    root = new_run_dir(spark, "warehouse")
    load_raw(spark, parquet_sources(spark, tables_dir), f"{root}/raw")
    return load(spark, f"{root}/raw", f"{root}/curated")


def refresh_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the whole refresh into a fresh warehouse folder and report every table written."""
    from lodgeflow.plans.layers import parquet_sources, refresh_warehouse as refresh

    return refresh(spark, parquet_sources(spark, tables_dir), new_run_dir(spark, "warehouse"))


def populate_metric_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create the SQL-defined metric tables in a fresh database, fill them by position, and report row counts."""
    import uuid

    from lodgeflow.plans.layers import create_metric_tables, populate_metric_tables as populate

    database = f"lodgeflow_metrics_{uuid.uuid4().hex[:10]}"
    create_metric_tables(spark, database, new_run_dir(spark, "metrics_db"))
    return populate(spark, _fact(spark, tables_dir), _dim_apartments(spark, tables_dir), database)


# Streaming: each job reads its table as a feed and runs until everything that has arrived is processed.


def _feed(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def stream_ingest_user_viewing(spark: SparkSession, tables_dir: str) -> DataFrame:
    from lodgeflow.streaming import feeds

    run = new_run_dir(spark, "stream")
    return feeds.stream_ingest_user_viewing(
        spark, _feed(tables_dir, "user_viewing"), f"{run}/raw_user_viewing", f"{run}/_checkpoints/ingest"
    )


def stream_fact_bookings(spark: SparkSession, tables_dir: str) -> DataFrame:
    from lodgeflow.streaming import feeds

    run = new_run_dir(spark, "stream")
    return feeds.stream_fact_bookings(
        spark, _feed(tables_dir, "bookings"), f"{run}/fact_bookings", f"{run}/_checkpoints/fact"
    )


def streaming_occupancy_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    from lodgeflow.streaming import feeds

    run = new_run_dir(spark, "stream")
    return feeds.streaming_occupancy_monthly(
        spark, _feed(tables_dir, "bookings"), f"{run}/occupancy_rate_monthly", f"{run}/_checkpoints/occupancy"
    )


def streaming_bookings_per_user_weekly(spark: SparkSession, tables_dir: str) -> DataFrame:
    from lodgeflow.streaming import feeds

    run = new_run_dir(spark, "stream")
    return feeds.streaming_bookings_per_user_weekly(
        spark, _feed(tables_dir, "bookings"), f"{run}/bookings_per_user_weekly", f"{run}/_checkpoints/weekly"
    )


def listing_views_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily views and distinct viewers per listing over the whole viewing table.

    The batch form of the streamed metric, for backfills and for reconciling
    the streamed table.
    """
    from lodgeflow.streaming import feeds

    return feeds.listing_views_daily(read_table(spark, tables_dir, "user_viewing"))


def streaming_listing_views_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    from lodgeflow.streaming import feeds

    run = new_run_dir(spark, "stream")
    return feeds.streaming_listing_views_daily(
        spark, _feed(tables_dir, "user_viewing"), f"{run}/listing_views_daily", f"{run}/_checkpoints/views"
    )


# Forecasts.


def forecast_monthly_occupancy(spark: SparkSession, tables_dir: str) -> DataFrame:
    from lodgeflow.operators import forecast

    return forecast.forecast_monthly_occupancy(_fact(spark, tables_dir))


def forecast_weekly_demand_by_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    from lodgeflow.operators import forecast

    return forecast.forecast_weekly_demand_by_location(
        _fact(spark, tables_dir), curate.listing_locations(*_listing_tables(spark, tables_dir))
    )
