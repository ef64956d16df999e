import pytest

from cartlake.llm.stages import run_stages


@pytest.fixture
def run(spark, tmp_path):
    """Provide a two-stage pipeline runner that returns the executed stage names and output IDs."""

    def run_pipeline(version="first", last_step="id * 10"):
        executed_stages = []

        def make_stage(name, sql_expr):
            def transform(spark, docs, corpus):
                executed_stages.append(name)
                return docs.selectExpr(f"{sql_expr} AS id")

            return name, transform

        stages = [make_stage("add", "id + 1"), make_stage("scale", last_step)]
        results = dict(run_stages(stages, spark.range(2), "", str(tmp_path), version))
        return executed_stages, sorted(row.id for row in results["scale"].collect())

    return run_pipeline


def test_failed_run_resumes_after_last_completed_stage(run):
    with pytest.raises(Exception, match="stopped on purpose"):
        run(last_step="if(id = 2, raise_error('stopped on purpose'), id)")
    assert run() == (["scale"], [10, 20])
    assert run() == ([], [10, 20])


def test_new_input_or_stage_rerun_invalidates_downstream_stages(run, tmp_path):
    run()
    next((tmp_path / "add").rglob("_FINISHED")).unlink()
    assert run() == run(version="second") == (["add", "scale"], [10, 20])
