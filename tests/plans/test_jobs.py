from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest

from cartlake.cli import main
from cartlake.plans.jobs import TABLE_JOBS, describe_jobs, run_job
from cartlake.plans.refresh import is_refreshed
from cartlake.sources.snapshots import MissingSnapshotError
from cartlake.sources.stored import StoredTable
from tests.support import DAY, files_under


def test_cli_runs_each_layer_separately(spark, lake, deliver, tmp_path):
    deliver(DAY)
    for job in (
        "land_tables",
        "land_feed",
        "promote_tables",
        "promote_feed",
        "sales_per_state",
    ):
        main([job, "2025-05-22", "--lake", str(tmp_path), "--format", "orc"])
    assert spark.read.orc(lake.curated("sales_per_state")).collect() == [
        ("SP", Decimal("58.90"))
    ]


def test_jobs_run_end_to_end_from_refresh_to_expiry(spark, lake, deliver):
    deliver(DAY)
    spark.sql("CREATE DATABASE weekly")

    run_job(lake, "daily_refresh", "2025-05-23")
    run_job(lake, "product_mean_price", DAY, database="weekly")
    run_job(lake, "orders_upsert", DAY)
    run_job(lake, "sales_history_backfill", "2025-05-30")
    run_job(lake, "landing_expiry", "2025-05-30")

    assert is_refreshed(lake, DAY)
    assert spark.table("weekly.product_mean_price").collect() == [("1", 1, 1, 58.9)]
    assert StoredTable(spark, lake.curated("orders_upsert")).read().count() == 1
    assert spark.read.parquet(lake.curated("sales_history")).count() == 1
    assert lake.landing("customers").dates() == []


@pytest.mark.parametrize("name", TABLE_JOBS)
def test_every_table_job_runs_by_name(lake, unruly, name):
    run_job(lake, name, DAY, source=unruly)
    assert files_under(lake.curated(name)) or files_under(lake.raw_root)


def test_cli_accepts_custom_layer_roots_and_manifest(lake, deliver, tmp_path):
    deliver(DAY)
    inbox = Path(lake.inbox, str(DAY))
    corrected_csv = (inbox / "order_items.csv").read_text().replace("58.90", "7")
    (inbox / "items export.csv").write_text(corrected_csv)
    (inbox / "stars.csv").write_text("stars\n5\n")
    root_args = [
        f"--{layer}={tmp_path}/own-{layer}" for layer in ("landing", "raw", "curated")
    ]
    manifest_args = ["--manifest", "order_items=items export.csv", "reviews=stars.csv"]

    main(
        [
            "daily_refresh",
            "2025-05-23",
            "--inbox",
            lake.inbox,
            *root_args,
            *manifest_args,
        ]
    )

    read_parquet = lake.spark.read.parquet
    assert read_parquet(f"{tmp_path}/own-curated/sales_per_state").collect() == [
        ("SP", 7)
    ]
    assert read_parquet(f"{tmp_path}/own-raw/reviews").first().stars == 5


def test_date_options_are_derived_from_loads_unless_overridden(
    spark, lake, small_sample, tmp_path
):
    def get_first_forecast_week(day, *options):
        job = "state_demand_forecast"
        main([job, day, "--lake", str(tmp_path), "--source", small_sample, *options])
        return min(
            row.week_start for row in spark.read.parquet(lake.curated(job)).collect()
        )

    assert get_first_forecast_week("2025-04-22") == date(2025, 3, 3)
    assert get_first_forecast_week(
        "2025-04-22", "--first-monday", "2024-01-01"
    ) == date(2025, 3, 31)
    with pytest.raises(ValueError, match="does not take train_before"):
        run_job(lake, "sales_per_state", DAY, train_before=DAY)


@pytest.mark.parametrize("name", ["sales_per_state", "payment_mix"])
def test_missing_archive_date_does_not_overwrite_report(lake, unruly, name):
    run_job(lake, name, DAY, source=unruly)
    files_before = files_under(lake.curated(name))
    with pytest.raises(MissingSnapshotError):
        run_job(lake, name, "2025-05-20", source=unruly)
    assert files_under(lake.curated(name)) == files_before


@pytest.mark.parametrize(
    ("job", "day", "complaint"),
    [
        ("sales_per_state", "2025-02-30", "invalid date"),
        ("sales", "2025-05-22", "unknown job"),
    ],
)
def test_rejects_unknown_job_or_invalid_date(lake, capsys, job, day, complaint):
    with pytest.raises(ValueError, match=complaint):
        run_job(lake, job, day)
    with pytest.raises(SystemExit) as exc_info:
        main([job, day, "--lake", "unused"])
    assert exc_info.value.code == 2
    assert complaint in capsys.readouterr().err


def test_cli_help_describes_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(
        name in help_text and desc in help_text
        for name, desc in describe_jobs().items()
    )
