from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from cartlake.sources import files
from cartlake.sources.scratch import (
    delete_if_scratch,
    persistent_path,
    materialize,
    release_scratch,
    scratch_path,
)


def make_fake_session(spark, master, checkpoint_dir):
    """Stub a session with different cluster settings, since a JVM allows only one SparkContext."""
    return SimpleNamespace(
        conf={"spark.checkpoint.dir": checkpoint_dir},
        sparkContext=SimpleNamespace(
            master=master, applicationId=master, getCheckpointDir=lambda: None
        ),
        _jvm=spark._jvm,
        _jsc=spark._jsc,
    )


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark, tmp_path):
    cluster_session = make_fake_session(spark, "yarn", str(tmp_path))
    first = scratch_path(cluster_session, "step")
    second = scratch_path(cluster_session, "step")
    assert first.startswith(f"file:{tmp_path}/")
    assert first != second


def test_checkpoint_dir_is_required_except_in_local_mode(spark):
    assert scratch_path(make_fake_session(spark, "local[2]", None), "step").startswith(
        "file:"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(make_fake_session(spark, "yarn", None), "step")


def test_materialized_dataframe_is_not_recomputed(spark):
    df = materialize(spark.range(3).select(F.current_timestamp().alias("now")))
    assert df.collect() == df.collect()


def test_deletes_only_scratch_paths_of_current_run(spark, tmp_path):
    scratch_dir = scratch_path(spark, "own")
    files.touch(spark, f"{scratch_dir}/file")
    traversal_path = scratch_dir + "/.." * scratch_dir.count("/") + str(tmp_path)

    assert not delete_if_scratch(spark, str(tmp_path))
    assert not delete_if_scratch(spark, traversal_path)
    assert tmp_path.exists()
    assert delete_if_scratch(spark, scratch_dir)
    assert not files.exists(spark, scratch_dir)


def test_release_scratch_preserves_other_files_in_checkpoint_dir(spark, tmp_path):
    cluster_session = make_fake_session(spark, "yarn", str(tmp_path))
    scratch_dir = scratch_path(cluster_session, "own")
    files.touch(spark, f"{scratch_dir}/file")
    files.touch(
        spark, persistent_file := persistent_path(cluster_session, "modules.zip")
    )
    (tmp_path / "of another job").touch()

    release_scratch(cluster_session)

    assert not files.exists(spark, scratch_dir)
    assert files.exists(spark, persistent_file)
    assert (tmp_path / "of another job").exists()
