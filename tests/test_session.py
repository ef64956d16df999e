import pytest

from cartlake.session import run_concurrently


def test_run_concurrently_inherits_local_properties_and_preserves_result_order(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("team", "finance")
    try:
        results = run_concurrently(
            spark, lambda n: (n, sc.getLocalProperty("team")), range(20)
        )
    finally:
        sc.setLocalProperty("team", None)
    assert results == [(n, "finance") for n in range(20)]


def test_run_concurrently_waits_for_all_jobs_before_raising(spark):
    completed = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda n: completed.append(1 / n), range(20))
    assert len(completed) == 19
