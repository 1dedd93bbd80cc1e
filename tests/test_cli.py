import pytest

from formline.cli import main
from tests.support import read_output, read_report


def test_job_applies_year_and_target_options(spark, tiny_dir, output):
    options = [
        "--start-year",
        "2019",
        "--end-year",
        "2021",
        "--test-year",
        "2020",
        "--target",
        "win",
    ]

    assert (
        main(["build_feature_sets", "--data", tiny_dir, "--output", output, *options])
        == 0
    )
    assert read_report(spark, output)["test_rows"] > 0
    assert (
        read_output(spark, output, "feature_sets").agg({"label": "avg"}).first()[0]
        < 0.15
    )


def test_report_is_printed_and_saved(spark, tiny_dir, output, capsys):
    assert main(["binary_metrics", "--data", tiny_dir, "--output", output]) == 0
    assert "f1_score" in capsys.readouterr().out
    assert not read_output(spark, output, "result").isEmpty()


def test_unknown_feature_fails_with_name_in_error(spark, tiny_dir, output, capsys):
    assert (
        main(
            [
                "build_model_matrix",
                "--data",
                tiny_dir,
                "--output",
                output,
                "--features",
                "going",
                "shoes",
            ]
        )
        == 1
    )
    assert "shoes" in capsys.readouterr().err


def test_job_that_writes_data_requires_output_dir(tiny_dir):
    with pytest.raises(SystemExit):
        main(["horse_state", "--data", tiny_dir])


def test_missing_data_dir_fails_with_path_in_error(spark, tmp_path, capsys):
    assert main(["binary_metrics", "--data", str(tmp_path / "nowhere")]) == 1
    assert "nowhere" in capsys.readouterr().err
