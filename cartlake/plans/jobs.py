"""Job registry and runner for schedulers and the command line."""

from __future__ import annotations

import inspect
import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame

from cartlake.changes import identities
from cartlake.changes import orders as order_changes
from cartlake.changes import products as product_changes
from cartlake.changes import sales as sales_changes
from cartlake.dates import DateLike, as_date, days_before
from cartlake.intake import csv_files, feed, hierarchy
from cartlake.models import (
    categories,
    demand,
    freight,
    late_delivery,
    recommendations,
    segments,
)
from cartlake.plans import (
    backfill,
    compaction,
    evolution,
    landing,
    raw,
    refresh,
    retention,
)
from cartlake.plans.lake import Lake
from cartlake.quality import keys, outliers, profiles, reconciliation, timelines
from cartlake.reports import (
    baskets,
    bestsellers,
    buyers,
    lines,
    logistics,
    payments,
    pricing,
    sales,
    sellers,
    trends,
)
from cartlake.schemas import FEED_TABLE
from cartlake.sources.curated import publish
from cartlake.sources.inbox import read_responses
from cartlake.sources.loads import Load
from cartlake.streaming import classes as class_streams
from cartlake.streaming import orders as order_streams
from cartlake.streaming import payments as payment_streams
from cartlake.streaming import raw as raw_streams
from cartlake.streaming import sales as sales_streams

logger = logging.getLogger(__name__)

# Output tables of the jobs that write to the raw layer instead of the curated layer.
_RAW_TABLES = {
    "stream_promote_order_items": "order_items",
    "stream_promote_feed": FEED_TABLE,
}


@dataclass(frozen=True)
class _Run:
    lake: Lake
    day: date
    source: str
    file_format: str
    database: str | None
    resume: bool


def run_job(
    lake: Lake,
    name: str,
    day: DateLike,
    *,
    source: str | None = None,
    file_format: str = "parquet",
    database: str | None = None,
    resume: bool = True,
    **options: object,
) -> None:
    """Run the job ``name`` for one date. Reports are written to the curated directory of that name.

    Args:
        source: Location of the reports' input tables; defaults to the lake's raw layer.
        file_format: Format of published reports.
        database: Catalog database in which published reports are registered, if any.
        resume: Whether a refresh resumes an incomplete run.
        options: Extra keyword arguments for the job function, such as ``train_before``.
    """
    run = _Run(
        lake, as_date(day), source or lake.raw_root, file_format, database, resume
    )
    if (job := {**LAKE_JOBS, **TABLE_JOBS}.get(name)) is None:
        raise ValueError(f"unknown job {name!r}")
    if unknown := options.keys() - inspect.signature(job).parameters.keys():
        raise ValueError(f"the job {name} does not take {', '.join(sorted(unknown))}")
    if name in LAKE_JOBS:
        job(run, **options)
    else:
        _run_table_job(name, run, options)


def describe_jobs() -> dict[str, str]:
    """Map each job name to the first line of its docstring."""
    jobs = {**LAKE_JOBS, **TABLE_JOBS}
    return {name: inspect.getdoc(job).splitlines()[0] for name, job in jobs.items()}


def _run_table_job(name: str, run: _Run, options: dict[str, object]) -> None:
    """Run a job with the arguments it accepts; publish the result unless it takes a ``target``."""
    job = TABLE_JOBS[name]
    target = (
        run.lake.raw(_RAW_TABLES[name]).root
        if name in _RAW_TABLES
        else run.lake.curated(name)
    )
    table = f"{run.database}.{name}" if run.database else None
    defaults = {
        "load_date": run.day,
        "target": target,
        "file_format": run.file_format,
        "table": table,
        "landing_root": run.lake.landing_root,
        "quarantine": f"{target}_quarantine",
        "model_path": f"{target}_saved/{datetime.now(timezone.utc):%Y-%m-%dT%H%M%S}",
    }
    kwargs = {
        key: defaults[key]
        for key in inspect.signature(job).parameters
        if key in defaults
    }
    if "load_date" in kwargs and "target" not in kwargs:
        Load(run.lake.spark, run.source, run.day).protect(target, table)
    result = job(run.lake.spark, run.source, **kwargs | options)
    if "target" not in kwargs:
        publish(result, target, run.file_format, table)


def _land_tables(run: _Run) -> None:
    """Land the date's CSV exports from the inbox, as received."""
    landing.land_tables(run.lake, run.lake.exports(run.day), run.day)


def _land_feed(run: _Run) -> None:
    """Land the date's feed responses from the inbox as nested JSON lines."""
    responses = read_responses(run.lake.spark, run.lake.inbox, run.day)
    landing.land_responses(run.lake, responses, run.day)


def _promote_tables(run: _Run) -> None:
    """Promote the date's landed tables to typed Parquet."""
    raw.promote_tables(run.lake, run.day, run.lake.csv_tables)


def _promote_feed(run: _Run) -> None:
    """Promote the date's landed feed to flat Parquet."""
    raw.promote_feed(run.lake, run.day)


def _daily_refresh(run: _Run) -> None:
    """Ingest the previous day's load from the inbox and refresh the three daily reports."""
    settings = {
        "file_format": run.file_format,
        "database": run.database,
        "resume": run.resume,
    }
    refresh.refresh_load(run.lake, days_before(run.day), **settings)


def _landing_expiry(run: _Run) -> None:
    """Expire landing partitions dated more than a week before the run date."""
    for table, day in retention.expire_landing(run.lake, run.day, run.lake.tables):
        logger.info("Expired %s", run.lake.landing(table).folder(day))


def _raw_compaction(run: _Run) -> None:
    """Compact small files in every raw table's partitions up to the run date."""
    for table in run.lake.tables:
        compaction.compact(run.lake.raw(table), run.day)


def _sales_history_backfill(run: _Run) -> None:
    """Backfill the revenue-by-state history for the month ending on the run date."""
    first_run = days_before(run.day, backfill.DEFAULT_SPAN_DAYS)
    target = run.lake.curated("sales_history")
    backfill.sales_history_backfill(
        run.lake.spark, run.source, first_run, run.day, target
    )


LAKE_JOBS: dict[str, Callable[[_Run], None]] = {
    "land_tables": _land_tables,
    "land_feed": _land_feed,
    "promote_tables": _promote_tables,
    "promote_feed": _promote_feed,
    "daily_refresh": _daily_refresh,
    "landing_expiry": _landing_expiry,
    "raw_compaction": _raw_compaction,
    "sales_history_backfill": _sales_history_backfill,
}

# Jobs with the signature ``job(spark, source, ...)`` that return a DataFrame.
TABLE_JOBS: dict[str, Callable[..., DataFrame]] = {
    job.__name__: job
    for job in (
        sales.sales_per_state,
        sales.sales_consolidated,
        sales.sales_subtotals,
        sales.sales_deduplicated,
        lines.delivered_sales_lines,
        trends.monthly_sales_growth,
        trends.daily_sales_rolling,
        pricing.product_price_tiers,
        pricing.product_price_tiers_exact,
        pricing.product_mean_price,
        pricing.price_cuts_approx,
        pricing.price_cuts_exact,
        pricing.category_price_tiers,
        pricing.category_price_quantiles_approx,
        pricing.sales_by_price_tier,
        bestsellers.top_products_per_state,
        bestsellers.product_revenue_concentration,
        sellers.seller_report,
        sellers.seller_dispatch_delays,
        sellers.state_trade_flows,
        logistics.delivery_performance,
        logistics.open_order_backlog,
        payments.payment_mix,
        buyers.buyer_cohorts,
        buyers.buyer_value_tiers,
        buyers.distinct_buyers_approx,
        baskets.products_bought_together,
        baskets.copurchase_groups,
        order_changes.order_snapshot_diff,
        order_changes.orders_upsert,
        order_changes.order_status_transitions,
        order_changes.late_arriving_orders,
        product_changes.product_history,
        product_changes.price_tier_migration,
        sales_changes.sales_incremental_update,
        sales_changes.sales_restatement,
        identities.buyer_identity_groups,
        profiles.column_profile,
        profiles.load_volume_check,
        keys.duplicate_key_audit,
        keys.orphan_key_audit,
        keys.frequent_keys_approx,
        timelines.order_timeline_validation,
        reconciliation.revenue_reconciliation,
        reconciliation.payment_reconciliation,
        outliers.price_outliers,
        csv_files.csv_text_scan,
        csv_files.csv_typed_scan,
        csv_files.csv_schema_inference,
        csv_files.csv_header_drift,
        csv_files.csv_resent_files,
        evolution.raw_schema_evolution,
        feed.feed_response_check,
        feed.feed_decode_tolerant,
        hierarchy.hierarchy_nodes,
        hierarchy.hierarchy_conflicts,
        hierarchy.hierarchy_changes,
        raw_streams.stream_promote_order_items,
        raw_streams.stream_promote_feed,
        class_streams.stream_current_classes,
        sales_streams.stream_sales_per_state,
        order_streams.stream_order_status,
        order_streams.stream_hourly_orders,
        payment_streams.stream_order_payment_match,
        late_delivery.late_delivery_model,
        freight.freight_model,
        categories.product_category_model,
        segments.buyer_segments,
        demand.state_demand_forecast,
        recommendations.product_recommendations,
        recommendations.recommendation_backtest,
    )
}
