"""Test queries on small synthetic datasets against hand-calculated results."""

import hashlib
import statistics
from datetime import date, datetime
from math import inf, log2, nan, sqrt

import pytest

from halfstar.queries.index import all_queries
from halfstar.sources.tables import TABLE_SCHEMAS
from tests import brute_force
from tests.helpers import DAY, collect_sorted_rows, write_table

FIRST, SECOND = date(1970, 1, 1), date(1970, 1, 2)
NOON = DAY // 2

# The global mean is 3. Without shrinkage, movies 10 and 20 and users 1 and 2 have biases 1 and -1.
# With a shrinkage of 5, the movie biases are 0.5 and -0.5 and the user biases are 0.55 and -0.55.
# All training ratings fall on the same day, so the day bias is 0.
MODEL_TABLES = {
    "ratings": [
        *[(1, 10, 5.0, 0)] * 3,
        *[(1, 20, 3.0, 0)] * 2,
        *[(2, 10, 2.5, 0)] * 2,
        *((2, 20, rating, 0) for rating in (1.0, 1.0, 2.0)),
    ],
    "probe_ratings": [
        (1, 1, 10, 5.0, 0),
        (2, 2, 20, 1.0, 0),
        (3, 9, 10, 4.0, 0),
        (4, 1, 20, 3.05, 9 * DAY),
        (5, 1, 10, None, 0),
    ],
    "movies": [(10, "Ten", "A|B"), (20, "Twenty", "A| A |(no genres listed)")],
}

# The means of movie 2 and user 2 exceed those of movie 1 and user 1 only after the ninth decimal place.
NEAR_TIE_RATINGS = [
    (1, 1, 4.0, 0),
    (2, 2, 4 + 1e-11, DAY),
    *[(3, 3, 3.5, 2 * DAY)] * 8,
    (4, 4, 0.0, 3 * DAY),
]


@pytest.fixture
def run(spark, tmp_path):
    def run_query(name, **tables):
        for table in TABLE_SCHEMAS:
            write_table(tmp_path, table, tables.get(table, []))
        return all_queries()[name](spark, str(tmp_path))

    return run_query


def approx_rows(*rows):
    return [
        tuple(pytest.approx(v) if isinstance(v, float) else v for v in row)
        for row in rows
    ]


def test_quality_audit_matches_nulls_and_nans_when_counting_duplicates(run):
    ratings = [
        *[(None, 1, nan, 0)] * 2,
        (1, 1, 3.25, 0),
        (1, 1, inf, None),
        (1, 7, None, 0),
    ]
    audit_df = run("rating_quality_audit", ratings=ratings, movies=[(1, "One", "A")])
    assert collect_sorted_rows(audit_df) == approx_rows(
        ("not_finite", 3, 0.6),
        ("null_item", 0, 0.0),
        ("null_rating", 1, 0.2),
        ("null_ts", 1, 0.2),
        ("null_user", 2, 0.4),
        ("off_scale", 1, 0.2),
        ("repeated_pair", 1, 0.2),
        ("repeated_row", 1, 0.2),
        ("unlisted_item", 1, 0.2),
    )


def test_catalogue_audit_ignores_case_only_for_ascii_letters(run):
    movies = [
        (1, " Up", "A|A"),
        (2, "uP ", "a"),
        (3, "É", None),
        (4, "é", "A|"),
        (5, " ", " A"),
    ]
    ratings = [(None, item, None, None) for item in (1, 1, 2, 3, 4, 9, None)]
    audit_df = run(
        "catalogue_audit", movies=movies, ratings=ratings, genre_names=[("A",)]
    )
    assert collect_sorted_rows(audit_df) == [
        (1, "repeated_genre", 2),
        (1, "repeated_title", 2),
        (2, "repeated_title", 1),
        (2, "unknown_genre", 1),
        (3, "no_genre", 1),
        (5, "no_title", 0),
        (5, "unrated", 0),
        (9, "unlisted", 1),
    ]


def test_screening_finds_constant_and_dominant_predictors(run):
    ratings = [(7, 1, 1.0, 0), (7, 1, 1.0, 0), (7, 4, 4.0, 0)]
    rows = {
        row[0]: row
        for row in collect_sorted_rows(run("predictor_screening", ratings=ratings))
    }
    assert [rows[name] for name in ("item_id", "item_count", "user_id")] == approx_rows(
        ("item_id", 2, 2 / 3, 3.0, 1.0),
        ("item_count", 2, 2 / 3, 1 / 3, -1.0),
        ("user_id", 1, 1.0, 0.0, None),
    )


def test_rank_correlation_uses_average_rank_for_ties(run):
    ratings = [
        (1, 1, rating, day * DAY) for rating, day in ((1.0, 0), (1.0, 1), (4.0, 5))
    ]
    rows = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(run("predictor_correlations", ratings=ratings))
    }
    assert rows.pop(("day_number", "rating")) == pytest.approx(
        (9 / sqrt(84), sqrt(3) / 2)
    )
    assert list(rows.values()) == [(None, None)] * 14


def test_enrichment_keeps_invalid_rows_and_rounds_noon_to_next_day(run):
    ratings = [(1, 1, None, NOON - 1), (2, 9, 3.0, NOON), (3, None, 3.0, None)]
    assert collect_sorted_rows(
        run("enriched_ratings", ratings=ratings, movies=[(1, None, " A")])
    ) == [
        (*ratings[0], True, None, " A", datetime(1970, 1, 1, 11, 59, 59), FIRST),
        (*ratings[1], False, None, None, datetime(1970, 1, 1, 12), SECOND),
        (*ratings[2], False, None, None, None, None),
    ]


def test_frequency_level_increments_at_100_ratings(run):
    ratings = (
        [(1, 1, 2.0, NOON - 1)] * 99 + [(2, 1, 4.0, -NOON)] + [(1, 1, 3.0, NOON)] * 100
    )
    assert collect_sorted_rows(run("daily_profile", ratings=ratings)) == approx_rows(
        (FIRST, 100, 2, 2.02, 0.5), (SECOND, 100, 1, 3.0, 0.5)
    )
    levels = collect_sorted_rows(
        run("user_day_frequency", ratings=ratings), "n", "freq_level"
    )
    assert levels == [(1, 0), (99, 0), (100, 1)]


def test_genre_year_profile_deduplicates_genres_and_uses_rounded_date(run):
    year_boundary_ts = 364 * DAY + NOON
    ratings = [
        (1, 1, 2.0, 0),
        (1, 1, 4.0, year_boundary_ts - 1),
        (2, 1, 5.0, year_boundary_ts),
        (1, 9, 1.0, 0),
    ]
    assert collect_sorted_rows(
        run("genre_year_profile", ratings=ratings, movies=[(1, "", "A| A|")])
    ) == [
        ("(no genres listed)", 1970, 1, 1, 1, 1.0),
        ("A", 1970, 2, 1, 1, 3.0),
        ("A", 1971, 1, 1, 1, 5.0),
    ]


def test_genre_ranking_favors_many_high_ratings_over_single_higher_rating(run):
    movies = [
        (1, "One", "A"),
        (2, "Two", "A|B"),
        (3, "Three", "A"),
        (4, "", "(no genres listed)"),
    ]
    top_movies_df = run("top_movies_per_genre", ratings=NEAR_TIE_RATINGS, movies=movies)
    expected = [("A", 1, 3), ("A", 2, 1), ("A", 3, 2), ("B", 1, 2)]
    assert (
        collect_sorted_rows(top_movies_df, "genre", "position", "item_id") == expected
    )


def test_means_equal_to_nine_decimals_are_ranked_by_id(run):
    item_ranking_df = run("item_mean_ranking", ratings=NEAR_TIE_RATINGS)
    assert collect_sorted_rows(
        item_ranking_df, "item_id", "position", "shrunk_position"
    ) == [
        (1, 1, 2),
        (2, 2, 3),
        (3, 3, 1),
        (4, 4, 4),
    ]
    for name, key in (("user_mean_ranking", "user_id"), ("day_mean_ranking", "day")):
        ranked_rows = collect_sorted_rows(
            run(name, ratings=NEAR_TIE_RATINGS), key, "n", "position"
        )
        assert [row[1:] for row in ranked_rows] == [(1, 1), (1, 2), (8, 3), (1, 4)]


def test_drift_is_in_stars_per_year_and_requires_two_distinct_days(run):
    ratings = [(1, 1, 1.0, 0), (2, 1, 3.0, 0), (3, 1, 3.0, 73 * DAY)]
    ratings += [(1, 2, 1.0, 0), (1, 2, 5.0, 9)]
    assert collect_sorted_rows(
        run("item_rating_drift", ratings=ratings)
    ) == approx_rows((1, None, 3, FIRST, date(1970, 3, 15), 7 / 3, 5.0))


def test_rmse_is_null_when_any_prediction_is_missing(run):
    assert collect_sorted_rows(run("probe_rmse", **MODEL_TABLES)) == approx_rows(
        ("item", "all", 4, 0, sqrt(3.1025 / 4)),
        ("item", "warm", 3, 0, sqrt(3.1025 / 3)),
        ("item_user", "all", 4, 1, None),
        ("item_user", "warm", 3, 0, sqrt(0.0025 / 3)),
        ("item_user_day", "all", 4, 1, None),
        ("item_user_day", "warm", 3, 0, sqrt(0.0025 / 3)),
        ("mean", "all", 4, 0, sqrt(9.0025 / 4)),
        ("mean", "warm", 3, 0, sqrt(8.0025 / 3)),
    )


def test_cold_start_user_has_zero_support_and_bias(run):
    assert collect_sorted_rows(run("error_by_support", **MODEL_TABLES)) == approx_rows(
        (0, 1, 1, -0.5, 0.5, 0.5), (1, 1, 3, 0.0, 1.9 / 3, 0.95 * sqrt(2 / 3))
    )


def test_calibration_uses_quarter_star_bins(run):
    assert collect_sorted_rows(
        run("prediction_calibration", **MODEL_TABLES)
    ) == approx_rows(
        (7, 1, 1.95, 1.0, 0.95, 0.95),
        (12, 1, 3.05, 3.05, 0.0, 0.0),
        (16, 1, 4.05, 5.0, 0.95, 0.95),
    )
    out_of_range_tables = {
        "ratings": [(1, 1, 7.0, 0)],
        "probe_ratings": [(1, 1, 1, 4.0, 0)],
    }
    assert collect_sorted_rows(
        run("prediction_calibration", **out_of_range_tables)
    ) == [(28, 1, 7.0, 4.0, 3.0, 1.0)]


def test_largest_errors_breaks_ties_by_probe_id(run):
    assert collect_sorted_rows(
        run("largest_errors", **MODEL_TABLES),
        "position",
        "probe_id",
        "title",
        "residual",
    ) == (
        approx_rows((1, 1, "Ten", 0.95), (2, 2, "Twenty", -0.95), (3, 4, "Twenty", 0.0))
    )


def test_cross_validation_matches_separate_fit_per_fold(run, tmp_path):
    ratings = [
        (u, i, (u * i % 9 + 1) / 2, (u + i) % 4 * DAY)
        for u in range(12)
        for i in range(u)
    ]
    metrics_by_lambda = {
        lam: metrics
        for lam, *metrics, _ in collect_sorted_rows(
            run("cross_validated_lambda", ratings=ratings)
        )
    }
    ratings_pdf = brute_force.load_valid_ratings(tmp_path)
    row_hashes = (
        hashlib.md5(f"3:{user}:{item}".encode()) for user, item, *_ in ratings
    )
    ratings_pdf["fold"] = [
        int(row_hash.hexdigest()[:8], 16) % 5 for row_hash in row_hashes
    ]
    for lam in (0, 2.25):
        scored_folds = (
            brute_force.add_bias_effects(
                ratings_pdf[ratings_pdf.fold != fold], fold_pdf, lam
            )
            for fold, fold_pdf in ratings_pdf.groupby("fold")
        )
        fold_rmses = [sqrt((fold_pdf.residual**2).mean()) for fold_pdf in scored_folds]
        assert metrics_by_lambda[lam] == pytest.approx(
            [statistics.fmean(fold_rmses), statistics.stdev(fold_rmses)]
        )
