import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from halfstar.queries.inputs import catalogue
from halfstar.recommend.similar_users import similar_user_pairs
from tests.helpers import make_ratings_df, collect_sorted_rows


def assert_high_pair_recall(actual, item_sets):
    eligible_users = sorted(
        (user, items) for user, items in item_sets.items() if len(items) >= 10
    )
    expected = {
        (a, b, len(left & right), len(left & right) / len(left | right))
        for (a, left), (b, right) in combinations(eligible_users, 2)
        if 5 * len(left & right) >= 3 * len(left | right)
    }
    assert expected and len(set(actual)) == len(actual) >= 0.9 * len(expected)
    assert set(actual) <= expected


def test_similar_users_with_duplicate_sets_chunked_sets_and_skewed_buckets(spark):
    item_sets = {user: set(range(12 + user % 2)) for user in range(20)}
    item_sets |= {user: {user, *range(12)} for user in range(50, 65)}
    item_sets |= {
        20 + offset: set(range(100 + offset, 128 + 3 * offset)) for offset in range(12)
    }
    item_sets |= {40: set(range(9)), 41: set(range(9))}
    ratings_df = make_ratings_df(
        spark,
        [(user, item, 3.0, 0) for user in item_sets for item in item_sets[user]] * 2,
    )
    assert_high_pair_recall(
        collect_sorted_rows(similar_user_pairs(ratings_df, piece_size=4)), item_sets
    )
