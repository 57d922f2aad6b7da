"""Test publishing recommendation changes when the job fails and is rerun."""

import pytest

from halfstar.jobs import list_changes
from halfstar.jobs.list_changes import (
    read_current_recommendations,
    update_recommendations,
)
from tests.support import rows_of, write_data_folder


def test_previous_recommendations_are_served_until_all_changes_are_published(
    spark, tmp_path, monkeypatch
):
    data_dir = write_data_folder(
        tmp_path / "data",
        ratings=[(7, 99, 3.0, 0)],
        movies=[(movie_id, "Film", "Spy") for movie_id in range(10, 20)],
        rating_feed=[(1, 7, 11, 3.0, 5, 5)],
        movie_updates=[
            (1, 10, None, None, True, 0),
            *((new_id, new_id, "New", "Spy", False, 0) for new_id in (2, 3, 4)),
        ],
    )
    output_dir = str(tmp_path / "out")
    with monkeypatch.context() as patch, pytest.raises(NameError):
        patch.delattr(list_changes, "explain_changes")
        update_recommendations(spark, data_dir, output_dir)
    assert sorted(
        row.movie_id
        for row in read_current_recommendations(spark, output_dir).collect()
    ) == list(range(10, 20))

    assert rows_of(
        update_recommendations(spark, data_dir, output_dir).select("movie_id", "change")
    ) == [
        *((movie_id, "added") for movie_id in (2, 3, 4)),
        (10, "withdrawn"),
        (11, "rated"),
        *((movie_id, "moved") for movie_id in range(12, 19)),
        (19, "outranked"),
    ]
    assert sorted(
        row.movie_id
        for row in read_current_recommendations(spark, output_dir).collect()
    ) == [2, 3, 4, *range(12, 19)]
