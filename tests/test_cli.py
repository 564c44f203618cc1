import pytest

from halfstar.cli import main
from halfstar.queries.index import all_queries
from halfstar.storage.versions import read_published
from tests.helpers import collect_sorted_rows, write_table, make_zip

pytestmark = pytest.mark.usefixtures("spark")


def test_help_describes_every_query(capsys):
    with pytest.raises(SystemExit):
        main(["query", "--help"])
    assert set(all_queries()) <= set(capsys.readouterr().out.split())


def test_scoring_requires_only_saved_model(spark, tmp_path):
    write_table(tmp_path, "ratings", [(1, 1, 2.0, 0), (2, 2, 4.0, 0)])
    write_table(tmp_path, "probe_ratings", [(1, 1, 2, None, None), (2, 9, 2, None, 0)])
    main(["fit", f"{tmp_path}/ratings.parquet", f"{tmp_path}/model", "--lam", "0"])
    write_table(tmp_path, "ratings", [])
    main(
        [
            "score",
            f"{tmp_path}/model",
            f"{tmp_path}/probe_ratings.parquet",
            f"{tmp_path}/scores",
        ]
    )
    predictions_df = read_published(spark, f"{tmp_path}/scores", "predictions")
    assert collect_sorted_rows(predictions_df, "probe_id", "pred") == [
        (1, 4.0),
        (2, None),
    ]


def test_query_command_publishes_result(spark, odd_dir, tmp_path):
    main(["query", odd_dir, "rating_overview", "--output", str(tmp_path)])
    assert (
        read_published(spark, f"{tmp_path}/rating_overview", "result").first().n_ratings
        > 0
    )


@pytest.mark.parametrize(
    "command, shown",
    [
        ("ingest {tmp} {tmp}/out", "Made Up"),
        ("load-ratings {tmp}/ratings.dat {tmp}/out", "1970-01-02"),
        ("load-movies {tmp}/movies.dat {tmp}/out", "Made Up"),
        ("merge-movies {tmp}/movies.dat {tmp}/out", "inserted"),
        ("merge-ratings {odd}/rating_feed.parquet {tmp}/out", "inserted"),
        ("stream-days {odd}/rating_feed.* {tmp}/out", "1970-01-"),
    ],
)
def test_commands_print_results(odd_dir, tmp_path, capsys, command, shown):
    members = {"ratings.dat": "1::7::4::43200\n", "movies.dat": "7::Made Up::Farce\n"}
    (tmp_path / "export.zip").write_bytes(make_zip(members))
    for name, text in members.items():
        (tmp_path / name).write_text(text)
    main([arg.format(tmp=tmp_path, odd=odd_dir) for arg in command.split()])
    assert shown in capsys.readouterr().out
