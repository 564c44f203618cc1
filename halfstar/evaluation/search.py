"""Evaluate many additive models for roughly the cost of one.

Per-item counts and residual sums do not depend on any hyperparameter, so they are aggregated once
and each candidate's item effect is derived from them. These sums are joined to the training and
test rows, which are then partitioned into user blocks. Each block fits, applies and discards the
user effects for every fold and candidate, emitting only the daily sums needed to compute the day
effects and RMSE. Shuffle size per rating is therefore the same for 1 candidate as for 64, and no
per-user state is persisted.
"""

import math
import statistics
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.functions.numeric import RANKING_DECIMALS, numeric_grid
from halfstar.functions.vectors import array_from_exprs
from halfstar.models.frequency import FrequencyScale
from halfstar.operators.blocks import (
    PARTIAL_SUMS_SCHEMA,
    BlockUsers,
    SplitSums,
    collect_split_sums,
    choose_num_blocks,
    with_user_block,
)
from halfstar.operators.cleaning import USER_ITEM_KEY
from halfstar.operators.joins import HotKeys, lookup, lookup_skewed
from halfstar.operators.packing import PackedBlocks
from halfstar.operators.sampling import fold_of
from halfstar.storage.scratch import (
    materialize,
    scratch_scope,
    create_local_df,
    to_scratch,
)

LAMBDA_GRID = numeric_grid(0, 10, 0.25)
N_FOLDS, FOLD_SEED = 5, 3

# Each block emits one row per fold, day and candidate, so long candidate lists are batched.
MAX_CANDIDATES_PER_PASS = 64

ROWS_PER_BLOCK = 500_000

# Daily aggregates of the residuals after item and user effects, for training and scored rows.
_DAY_SUMS = (
    "n_train",
    "train_sum",
    "n_scored",
    "n_defined",
    "scored_sum",
    "scored_squares",
)
_DAY_SCHEMA = "fold int, fit int, day date, " + ", ".join(
    f"{name} double" for name in _DAY_SUMS
)


class Candidate(NamedTuple):
    """Regularization strength for each effect; None disables the effect."""

    lam_item: float | None = None
    lam_user: float | None = None
    lam_day: float | None = None
    frequency: FrequencyScale | None = None

    @classmethod
    def shared(cls, lam: float) -> "Candidate":
        return cls(lam, lam, lam)


class CandidateScores(NamedTuple):
    """The number of scored rows and each candidate's RMSE (None if no rows were scored)."""

    n: int
    rmse: list[float | None]


def score_candidates(
    train: DataFrame, test: DataFrame, candidates: Sequence[Candidate]
) -> CandidateScores:
    """Fit on `train` and score the `test` rows whose user and item both appear in `train`."""
    columns = "user_id", "item_id", "day", "rating"
    rows = train.selectExpr(*columns, "-1 AS own_fold").union(
        test.selectExpr(*columns, "0")
    )
    return _score_folds(rows, candidates, 1).get(
        0, CandidateScores(0, [None] * len(candidates))
    )


@scratch_scope()
def cross_validate(
    ratings: DataFrame,
    candidates: Sequence[Candidate],
    n_folds: int = N_FOLDS,
    seed: int = FOLD_SEED,
) -> list[tuple[float | None, float | None]]:
    """Return each candidate's RMSE mean and standard deviation across folds with scored rows."""
    own_fold = fold_of(n_folds, seed).cast("int").alias("own_fold")
    folds_df = to_scratch(
        ratings.select("user_id", "item_id", "day", "rating", own_fold)
    )
    fold_scores = _score_folds(folds_df, candidates, n_folds).values()
    errors = [
        [scores.rmse[index] for scores in fold_scores]
        for index in range(len(candidates))
    ]
    return [
        (
            statistics.fmean(rmses) if rmses else None,
            statistics.stdev(rmses) if len(rmses) > 1 else None,
        )
        for rmses in errors
    ]


def find_best_index(
    errors: Sequence[float | None], decimals: int = RANKING_DECIMALS
) -> int:
    """Return the index of the lowest error. Ties resolve to the first, and None ranks last."""
    rounded = [
        math.inf if error is None else round(error, decimals) for error in errors
    ]
    return rounded.index(min(rounded))


def build_results_table(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: str,
    errors: Sequence[float | None],
) -> DataFrame:
    """Build a DataFrame with one row per candidate, where `best` flags the lowest error."""
    best_index = find_best_index(errors)
    flagged_rows = [(*row, index == best_index) for index, row in enumerate(rows)]
    return create_local_df(spark, flagged_rows, f"{schema}, best boolean")


def _score_folds(
    rows: DataFrame, candidates: Sequence[Candidate], n_folds: int
) -> dict[int, CandidateScores]:
    """For each fold, score the rows with that `own_fold` using a model fit on all other rows."""
    scores: dict[int, CandidateScores] = {}
    for start in range(0, len(candidates), MAX_CANDIDATES_PER_PASS):
        batch = candidates[start : start + MAX_CANDIDATES_PER_PASS]
        for fold, n_scored, errors in _score_in_one_pass(rows, batch, n_folds):
            scores.setdefault(fold, CandidateScores(n_scored, [])).rmse.extend(errors)
    return scores


@scratch_scope()
def _score_in_one_pass(
    rows: DataFrame, candidates: Sequence[Candidate], n_folds: int
) -> list[tuple]:
    """Compute each candidate's per-fold RMSE after applying item, user and day effects."""
    hot_users = HotKeys.find_each(rows, [("user_id",), ("item_id",), ("day",)])[
        "user_id",
    ]
    item_sums = _ItemSums(
        rows, n_folds, any(candidate.frequency for candidate in candidates)
    )
    items = item_sums.table
    base_candidates = [candidate._replace(lam_day=None) for candidate in candidates]
    fits = _UserFits(list(dict.fromkeys(base_candidates)), items.stats["means"])

    n_blocks = choose_num_blocks(
        rows.sparkSession, items.stats["n_ratings"] or 0, ROWS_PER_BLOCK
    )
    joined_df = (
        lookup_skewed(rows, item_sums.counts, items)
        .dropna(subset=USER_ITEM_KEY)
        .drop("item_id")
    )
    blocks = PackedBlocks(with_user_block(joined_df, hot_users, n_blocks), n_blocks)
    split_sums: SplitSums = {}
    if hot_users.hashes:
        split_sums = collect_split_sums(
            blocks.apply(fits.partial_sums, PARTIAL_SUMS_SCHEMA)
        )
    daily_df = (
        blocks.apply(lambda block: fits.day_sums(block, split_sums), _DAY_SCHEMA)
        .groupBy("fold", "fit", "day")
        .agg(*(F.sum(name).alias(name) for name in _DAY_SUMS))
    )
    errors = array_from_exprs(
        _error_sql(fits.candidates.index(base), candidate.lam_day)
        for base, candidate in zip(base_candidates, candidates, strict=True)
    )
    n_scored = F.expr("bigint(sum(n_scored) FILTER (WHERE fit = 0))")
    return (
        daily_df.where("n_scored > 0")
        .groupBy("fold")
        .agg(n_scored, errors.alias("rmse"))
        .collect()
    )


def _error_sql(fit_index: int, lam_day: float | None) -> str:
    """Build a SQL aggregate over daily sums for the RMSE after subtracting day effects."""
    b_t = "0D"
    if lam_day is not None:
        b_t = f"if(n_train > 0 AND day IS NOT NULL, train_sum / (n_train + {lam_day}D), 0D)"
    daily_sse = (
        f"greatest(0D, scored_squares - {b_t} * (2 * scored_sum - n_defined * {b_t}))"
    )
    total_sse = f"sum({daily_sse}) FILTER (WHERE fit = {fit_index} AND n_defined > 0)"
    return f"sqrt({total_sse} / sum(n_scored) FILTER (WHERE fit = 0))"


class _ItemSums:
    """Per-item aggregates of the training rows, with one set of columns per fold."""

    def __init__(self, rows: DataFrame, n_folds: int, with_frequency: bool):
        self._folds = range(n_folds)
        aggs = {"item_n": "count(*)", "item_sum": "sum(rating)"}
        if with_frequency:
            day_counts_df = rows.groupBy("day").agg(
                *self._per_fold({"day_count": "count(*)"})
            )
            rows = lookup(rows, materialize(day_counts_df, "day"))
            aggs["item_ln_freq"] = "avg(ln(day_count_{fold}))"
        means = array_from_exprs(
            f"try_divide(sum(item_sum_{fold}), sum(item_n_{fold}))"
            for fold in self._folds
        )
        items_df = rows.groupBy("item_id").agg(
            F.count("*").alias("n"), *self._per_fold(aggs)
        )
        stored = materialize(items_df, "item_id", means=means, n_ratings=F.sum("n"))
        self.counts = stored.select("n")
        self.table = stored.select(
            *(f"{name}_{fold}" for name in aggs for fold in self._folds)
        )

    def _per_fold(self, aggregates: dict[str, str]) -> list[Column]:
        return [
            F.expr(
                f"{sql.format(fold=fold)} FILTER (WHERE own_fold != {fold}) AS {name}_{fold}"
            )
            for name, sql in aggregates.items()
            for fold in self._folds
        ]


class _UserFits(NamedTuple):
    """The distinct item and user effect configurations, and each fold's mean training rating."""

    candidates: list[Candidate]
    means: list[float | None]

    def partial_sums(self, block: pa.Table) -> pa.Table:
        """Stack `_user_sums` of every fold and candidate for users split across blocks."""
        block = block.filter(block["is_split"])
        users, sums = BlockUsers(block), []
        for fold in range(len(self.means)):
            sums += [user_sums for _, user_sums in self._user_sums(block, users, fold)]
        return users.partial_sums(np.vstack(sums))

    def day_sums(self, block: pa.Table, split_sums: SplitSums) -> pa.Table:
        """Compute the block's partial `_DAY_SUMS` per fold, candidate and day."""
        users, tables = BlockUsers(block), []
        days = block["day"].combine_chunks().dictionary_encode(null_encoding="encode")
        n_days = len(days.dictionary)

        def sum_by_day(
            bins: np.ndarray, values: np.ndarray | None = None
        ) -> np.ndarray:
            return (
                np.bincount(bins, values, 3 * n_days)
                .reshape(3, n_days)[:2]
                .astype(float)
            )

        for fold in range(len(self.means)):
            for fit_index, (residual, sums) in enumerate(
                self._user_sums(block, users, fold)
            ):
                n, total = users.complete(
                    sums, split_sums, slice(2 * len(tables), 2 * len(tables) + 2)
                )
                if fit_index == 0:
                    # Row roles: 0 = training, 1 = scored, 2 = excluded (cold-start user or item).
                    is_cold = (n[users.of_row] == 0) | (
                        block[f"item_n_{fold}"].to_numpy() == 0
                    )
                    role = np.where(
                        block["own_fold"].to_numpy() == fold, 1 + is_cold, 0
                    )
                    bins = role * n_days + days.indices.to_numpy()
                    n_train, n_scored = sum_by_day(bins)
                if (lam := self.candidates[fit_index].lam_user) is not None:
                    residual = (
                        residual - _safe_divide(total, n + lam, 0.0)[users.of_row]
                    )
                n_defined = n_scored
                is_undefined = np.isnan(residual)
                if is_undefined.any():
                    n_defined = sum_by_day(bins, ~is_undefined)[1]
                    residual = np.where(is_undefined, 0.0, residual)
                train_sum, scored_sum = sum_by_day(bins, residual)
                scored_squares = sum_by_day(bins, residual * residual)[1]
                keys = np.full(n_days, fold, np.int32), np.full(
                    n_days, fit_index, np.int32
                )
                values = (
                    n_train,
                    train_sum,
                    n_scored,
                    n_defined,
                    scored_sum,
                    scored_squares,
                )
                names = ["fold", "fit", "day", *_DAY_SUMS]
                tables.append(pa.table([*keys, days.dictionary, *values], names))
        return pa.concat_tables(tables)

    def _user_sums(
        self, block: pa.Table, users: BlockUsers, fold: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each candidate's item-adjusted residuals and per-user training counts and sums.

        A residual is NaN where a frequency scale of zero makes the item effect undefined.
        """

        def get_item_stat(name: str) -> np.ndarray:
            return block[f"item_{name}_{fold}"].fill_null(0).to_numpy().astype(float)

        mu = self.means[fold] or 0.0
        n_users = len(users.ids)
        centred = block["rating"].to_numpy() - mu
        item_n = get_item_stat("n")
        item_total = get_item_stat("sum") - item_n * mu
        train_bins = np.where(
            block["own_fold"].to_numpy() != fold, users.of_row, n_users
        )
        counts = np.bincount(train_bins, minlength=n_users)[:n_users]
        for candidate in self.candidates:
            residual = filled_residual = centred
            if candidate.lam_item is not None:
                b_i = _safe_divide(item_total, item_n + candidate.lam_item, 0.0)
                if scale := candidate.frequency:
                    divisor = 1 + get_item_stat("ln_freq") / (
                        math.log(scale.log_base) * scale.divisor
                    )
                    b_i = _safe_divide(b_i, divisor, np.nan)
                residual = centred - b_i
                filled_residual = (
                    np.where(np.isnan(b_i), 0.0, residual) if scale else residual
                )
            totals = np.bincount(train_bins, filled_residual, n_users)[:n_users]
            yield residual, np.stack([counts, totals], dtype=float)


def _safe_divide(numerator: np.ndarray, by: np.ndarray, default: float) -> np.ndarray:
    return np.divide(numerator, by, out=np.full(len(by), default), where=by != 0)
