"""Test the command-line interface."""

import pytest

from halfstar import GenreMode, ModelRegistry, Penalties
from halfstar.cli import COMMANDS, build_parser, main


@pytest.mark.parametrize("command", COMMANDS)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        main([command, "--help"])
    assert f"halfstar {command}" in capsys.readouterr().out


def test_options_are_parsed_into_typed_values():
    args = build_parser().parse_args(
        ["tune-refit", "folder", "--subset-rows", "500", "--grid", "2,0.5"]
    )
    assert (args.subset_rows, args.grid) == (500, (0, 0.5, 1, 1.5, 2))


def test_invalid_penalties_are_rejected(capsys):
    with pytest.raises(SystemExit, match="2"):
        main(["train", "in", "out", "--penalties", "1,2"])
    assert "--penalties" in capsys.readouterr().err


def test_train_and_score_end_to_end(spark, small_data, tmp_path):
    model_dir = str(tmp_path / "model")
    scores_dir = str(tmp_path / "scores")
    main(
        ["train", small_data, model_dir, "--penalties", "1,2,3,4", "--mode", "as_coded"]
    )
    main(["score", model_dir, f"{small_data}/score_requests.parquet", scores_dir])
    model = ModelRegistry(spark, model_dir).load()
    assert (model.penalties, model.mode) == (Penalties(1, 2, 3, 4), GenreMode.AS_CODED)
    requests_df = spark.read.parquet(f"{small_data}/score_requests.parquet")
    assert (
        spark.read.parquet(f"{scores_dir}/predictions").dropna(subset="pred").count()
        == requests_df.count()
    )


def test_query_prints_and_writes_result(spark, small_data, tmp_path, capsys):
    main(["query", "rating_summary", small_data, "--output", str(tmp_path / "summary")])
    assert "Mean rating: " in capsys.readouterr().out
    assert spark.read.parquet(str(tmp_path / "summary")).count() == 1
