"""Test that each job with a SQL definition returns the same rows as that query in DuckDB."""

import re
from collections import Counter
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrameWriter

import cartlake
from cartlake.operators.joins import SkewedKeys
from cartlake.plans.backfill import sales_history_backfill
from cartlake.plans.catalog import publish_to_catalog
from cartlake.plans.jobs import TABLE_JOBS
from cartlake.plans.landing import land_feed
from tests.support import assert_matches_sql, get_physical_plan

JOBS = {
    **TABLE_JOBS,
    "land_feed": land_feed,
    "publish_to_catalog": publish_to_catalog,
    "sales_history_backfill": sales_history_backfill,
}
SQL_FILES = Path(cartlake.__file__).parent.glob("*/sql/*.sql")
SQL_DEFINITIONS = sorted(path for path in SQL_FILES if path.stem in JOBS)

pytestmark = pytest.mark.parametrize(
    "definition", SQL_DEFINITIONS, ids=lambda path: path.stem
)


def assert_job_matches_definition(spark, definition, source):
    result_df = JOBS[definition.stem](spark, source)
    assert_matches_sql(result_df, definition.read_text(encoding="utf-8"), source)
    return result_df


def test_job_matches_sql_on_sample_data(spark, definition, sample):
    assert_job_matches_definition(spark, definition, sample)


@pytest.fixture
def seen(monkeypatch):
    """Capture the DataFrames that a job writes or samples for skew detection."""
    captured = SimpleNamespace(written=[], sampled=[])

    def spy_on_init(cls, captured_dfs):
        original_init = cls.__init__

        def patched_init(self, df, *args):
            captured_dfs.append(df)
            original_init(self, df, *args)

        monkeypatch.setattr(cls, "__init__", patched_init)

    spy_on_init(DataFrameWriter, captured.written)
    spy_on_init(SkewedKeys, captured.sampled)
    return captured


def test_job_matches_sql_on_skewed_and_invalid_data(
    spark, definition, unruly, as_if_large, seen, capsys
):
    result_df = assert_job_matches_definition(spark, definition, unruly)

    for df in [*seen.written, result_df]:
        plan = get_physical_plan(df, capsys)
        assert not re.search(
            "CartesianProduct|NestedLoopJoin|SinglePartition|EvalPython", plan
        )
    samples_per_table_and_load = Counter(
        (
            file,
            *re.findall(r"EqualTo\(load_date,(.*?)\)", get_physical_plan(df, capsys)),
        )
        for df in seen.sampled
        for file in df.inputFiles()
        if unruly in file
    )
    assert max(samples_per_table_and_load.values(), default=0) <= 1


def test_job_matches_sql_on_empty_tables(spark, definition, empty):
    assert_job_matches_definition(spark, definition, empty)
