import pytest

from halfstar.evaluation.backtest import backtest_by_year
from tests.helpers import counting_rows, make_random_ratings


@pytest.mark.usefixtures("as_if_large")
def test_backtest_shuffles_ratings_twice_regardless_of_year_count(spark):
    with counting_rows(spark) as metrics:
        yearly_results = backtest_by_year(make_random_ratings(spark, 20_000)).collect()
    assert (
        len(yearly_results) == 10
        and metrics.shuffled < 2.5 * 20_000
        and metrics.written < 1_000
    )
