from types import SimpleNamespace

import pytest
from formline.sources.tables import create_local_dataframe
from formline.sources.versions import get_latest_version_path, new_version, publish
from formline.workspace import materialize, get_shared_folder
from tests.support import read_output


def make_key_value_df(spark, *rows):
    return create_local_dataframe(spark, rows, "key int, value string")


def test_interrupted_job_preserves_previous_version(spark, output):
    with pytest.raises(FileNotFoundError):
        get_latest_version_path(spark, output)
    publish(make_key_value_df(spark, (1, "first")), output, "rows")

    with pytest.raises(KeyboardInterrupt), new_version(spark, output) as path:
        make_key_value_df(spark, (1, "half done")).write.parquet(f"{path}/rows")
        raise KeyboardInterrupt
    assert read_output(spark, output, "rows").collect() == [(1, "first")]

    publish(make_key_value_df(spark, (1, "second")), output, "rows")
    assert read_output(spark, output, "rows").collect() == [(1, "second")]


def test_publish_preserves_unrelated_files_in_output_dir(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    publish(make_key_value_df(spark, (1, "a")), str(tmp_path), "rows")

    assert (tmp_path / "notes.txt").read_text() == "mine"


def test_version_lookup_handles_glob_characters_in_path(spark, tmp_path):
    output_dir = str(tmp_path / "a [b] {c,d}*")
    for _ in range(12):
        with new_version(spark, output_dir):
            pass

    assert get_latest_version_path(spark, output_dir) == f"{output_dir}/v00000012"


def test_materialize_writes_to_checkpoint_dir(spark):
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file
        for file in materialize(spark.range(3)).inputFiles()
    )


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)

    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
