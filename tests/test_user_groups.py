import pytest

from halfstar.models.bias import ITEM_USER, fit_bias_model
from halfstar.operators import user_groups
from halfstar.storage.scratch import materialize
from tests.helpers import assert_same_table, make_random_ratings


@pytest.fixture(scope="module")
def ratings(spark):
    return make_random_ratings(spark, 10_000, hot_share=0.5)


@pytest.fixture(scope="module")
def model(ratings):
    return fit_bias_model(
        ratings.where("item_id > 0 AND user_id != 1"), effects=ITEM_USER
    )


@pytest.fixture(autouse=True)
def small_blocks(monkeypatch):
    monkeypatch.setattr(user_groups, "ROWS_PER_BLOCK", 700)


def test_predict_with_preserves_columns_and_matches_join_based_predict(spark, model):
    input_df = spark.range(4_000).selectExpr(
        "id",
        "int(if(id % 2 = 0, 0, nullif(id % 301, 5))) AS user_id",
        "nullif(id % 33, 7) AS item_id",
        "nullif(string(id % 3), '1') AS `a.text`",
        "timestamp_seconds(id) AS block",
        "named_struct('list', array(id), 'map', map('k', id % 2 = 0)) AS nested",
        "cast(id / 8 AS decimal(9, 3)) AS price",
    )
    expected = model.predict(input_df).toArrow().sort_by("id").to_pylist()
    assert model.predict_with(input_df).toArrow().sort_by("id").to_pylist() == expected
    assert model.predict_with(input_df.limit(0)).isEmpty()


def test_residual_sums_are_complete_for_users_spanning_blocks(spark, ratings, model):
    labels_df = spark.range(25).selectExpr(
        "id AS item_id", "array('all', string(id % 3)) AS labels"
    )
    scored_df = model.score(ratings).selectExpr("*", "1 AS n")
    labelled_df = scored_df.join(labels_df, "item_id").selectExpr(
        "*", "explode(labels) AS label"
    )
    for df, label_table in (
        (scored_df, None),
        (labelled_df, materialize(labels_df, "item_id")),
    ):
        actual_df = model.residual_sums(ratings, label_table)
        expected_df = (
            df.groupBy(actual_df.columns[:2])
            .sum(*actual_df.columns[2:])
            .toDF(*actual_df.columns)
        )
        assert_same_table(actual_df.toArrow(), expected_df.toArrow())


def test_large_item_tables_increase_group_count(spark, monkeypatch):
    items = materialize(
        spark.range(600).selectExpr("id AS item_id", "-id AS value"), "item_id"
    )
    monkeypatch.setattr(user_groups, "ITEM_BYTES_PER_GROUP", items.n_bytes // 20)
    input_df = spark.range(600).selectExpr("id AS user_id", "id AS item_id")
    groups = user_groups.UserGroups(input_df, [], [items])
    actual_df = groups.apply(
        lambda block: block.by_item[0].of(block.rows), "value long"
    )
    values, partition_ids = zip(
        *actual_df.selectExpr("value", "spark_partition_id()").collect(), strict=True
    )
    assert sorted(values) == list(range(-599, 1)) and len(set(partition_ids)) >= 20
