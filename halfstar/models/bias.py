"""The additive bias model `rating = mu + b_i + b_u + b_t`.

Effects are fitted sequentially, each once, on the residuals of the previous ones. An effect is the
sum of those residuals divided by `n + lam`, so `lam` shrinks effects with few ratings towards zero.
Each costs one scan of the ratings and one shuffle of partial sums. If there may be too many users
to broadcast, the ratings are instead partitioned into user blocks, and the user and day effects are
fitted in a single pass.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from enum import StrEnum
from functools import partial
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.functions.numeric import shrunk_mean
from halfstar.operators.blocks import choose_num_blocks, with_user_block
from halfstar.operators.entities import stack_entities
from halfstar.operators.joins import HotKeys, fits_broadcast, lookup, lookup_skewed
from halfstar.operators.packing import PackedBlocks
from halfstar.operators.profiles import rating_sums
from halfstar.operators.user_groups import (
    Block,
    PairLookup,
    UserGroups,
    lookup_values,
    explode_lists,
    lookup_pairs,
)
from halfstar.storage.scratch import SizedTable, materialize

# Default regularization strength, used wherever `lam` is not tuned.
DEFAULT_LAM = 5.0

_ROWS_PER_BLOCK = 1_000_000
_BLOCK_KEYS = {("user_id", "bigint"), ("day", "date")}
_BLOCK_SCHEMA = (
    "user_id long, n long, b_u double, day date, total double, is_day boolean"
)
_GROUP_COLUMNS = {("user_id", "bigint"), ("item_id", "bigint"), ("rating", "double")}


class Effect(NamedTuple):
    """A bias term of the model. A missing `optional` effect counts as zero in predictions."""

    kind: str
    key: tuple[str, ...]
    column: str
    optional: bool = False


ITEM = Effect("item", ("item_id",), "b_i")
USER = Effect("user", ("user_id",), "b_u")
DAY = Effect("day", ("day",), "b_t", optional=True)
ITEM_USER = (ITEM, USER)
ITEM_USER_DAY = (ITEM, USER, DAY)


class FitMethod(StrEnum):
    """How a model's effects were fitted, which determines how the model can be updated."""

    ONE_PASS = "one_pass"
    AROUND_GIVEN_MEAN = "one_pass_around_given_mean"
    FREQUENCY_SCALED = "frequency_scaled"
    JOINT = "joint"


@dataclass(frozen=True)
class BiasModel:
    """The global mean and one table per effect, holding its key, row count `n` and value.

    `mu` is None if the training data was empty.
    """

    mu: float | None
    lam: float
    tables: Mapping[Effect, SizedTable]
    fitting: FitMethod = FitMethod.ONE_PASS

    @property
    def method(self) -> str:
        """The model name, such as 'item_user', or 'mean' if it has no effects."""
        return "_".join(effect.kind for effect in self.tables) or "mean"

    @property
    def prediction(self) -> Column:
        """The unclipped prediction expression, for rows that have the effect columns."""
        terms = (
            F.zeroifnull(effect.column) if effect.optional else F.col(effect.column)
            for effect in self.tables
        )
        return sum(terms, F.lit(self.mu).cast("double"))

    def predict(self, df: DataFrame, *extra_tables: SizedTable) -> DataFrame:
        """Add the effect columns and `pred`, which is null if a required effect was not fitted.

        Any `extra_tables` are joined along with the effect tables.
        """
        tables = [table.select(effect.column) for effect, table in self.tables.items()]
        if ITEM in self.tables and "n" in self.tables[ITEM].frame.columns:
            joined = lookup_skewed(df, self.tables[ITEM], *tables, *extra_tables)
        else:
            joined = lookup(df, *tables, *extra_tables)
        return joined.withColumn("pred", self.prediction)

    def predict_with(self, df: DataFrame, *lookups: PairLookup) -> DataFrame:
        """Like `predict`, but also add the columns of `lookups`, which all share one shuffle."""
        tables = {
            effect: table.select(effect.column) for effect, table in self.tables.items()
        }
        if ITEM in tables and USER in tables:
            effects = (
                tables.pop(USER),
                tables.pop(ITEM),
                _lookup_effects,
                "b_i double, b_u double",
            )
            lookups = PairLookup(*effects), *lookups
        joined = lookup(lookup_pairs(df, *lookups), *tables.values())
        return joined.withColumn("pred", self.prediction)

    def score(self, ratings: DataFrame) -> DataFrame:
        """Return the ratings that can be predicted, with their effects, `pred` and `residual`."""
        predicted = self.predict(ratings).where(F.isnotnull("pred"))
        return predicted.withColumn("residual", F.col("rating") - F.col("pred"))

    def residual_sums(
        self, ratings: DataFrame, labels: SizedTable | None = None
    ) -> DataFrame:
        """Aggregate scored ratings by user and item into `n` and `residual` and `rating` sums.

        Given a table with a `labels` array per item, group by user and `label` instead.
        """
        key, key_type = ("item_id", "long") if labels is None else ("label", "string")
        tables = [] if labels is None else [labels]
        if tuple(self.tables) == ITEM_USER and _GROUP_COLUMNS <= set(ratings.dtypes):
            items, users = (
                table.select(effect.column) for effect, table in self.tables.items()
            )
            rows = ratings.select("user_id", "item_id", "rating")
            groups = UserGroups(rows, [users], [items, *tables])
            schema = f"user_id long, {key} {key_type}, n long, residual double, rating double"
            partials = groups.apply(partial(_sum_block_residuals, self.mu, key), schema)
            if not groups.splits_users:
                return partials
        else:
            partials = self.score(lookup(ratings, *tables, read_again=True)).withColumn(
                "n", F.lit(1)
            )
            partials = (
                partials
                if labels is None
                else partials.withColumn(key, F.explode("labels"))
            )
        sums = (F.sum(name).alias(name) for name in ("n", "residual", "rating"))
        return partials.groupBy("user_id", key).agg(*sums)

    def extend(self, ratings: DataFrame, effect: Effect) -> BiasModel:
        """Return a new model with `effect` added, fitted on this model's residuals."""
        value = shrunk_mean(F.sum("residual"), F.count("*"), self.lam)
        fitted = (
            self.score(ratings)
            .groupBy(*effect.key)
            .agg(F.count("*").alias("n"), value.alias(effect.column))
        )
        return replace(
            self, tables={**self.tables, effect: materialize(fitted, *effect.key)}
        )

    def steps(self) -> list[BiasModel]:
        """Return the nested models from mean-only up to this one, adding one effect at a time."""
        fitted = list(self.tables.items())
        return [
            replace(self, tables=dict(fitted[:size])) for size in range(len(fitted) + 1)
        ]

    def effect_rows(self) -> DataFrame:
        """Union the item, user and day effects into columns `kind`, `entity`, `n` and `effect`."""
        return stack_entities(
            {
                effect.kind: table.select(
                    "n", F.col(effect.column).alias("effect")
                ).frame
                for effect, table in self.tables.items()
            }
        )


def fit_bias_model(
    ratings: DataFrame,
    lam: float = DEFAULT_LAM,
    effects: Sequence[Effect] = ITEM_USER_DAY,
    mu: float | None = None,
) -> BiasModel:
    """Fit the effects on usable ratings, centred on `mu` if given and on their mean otherwise."""
    if lam < 0:
        raise ValueError(f"lam must not be negative, but is {lam}")
    first, *remaining = effects
    sums = rating_sums(ratings, first.key)
    fit_method = FitMethod.ONE_PASS if mu is None else FitMethod.AROUND_GIVEN_MEAN
    mu = sums.stats["mu"] if mu is None else mu
    value = shrunk_mean(F.col("total") - F.col("n") * mu, F.col("n"), lam)
    model = BiasModel(
        mu, float(lam), {first: sums.select("n", value.alias(first.column))}, fit_method
    )
    if not fits_broadcast(model.tables[first]):
        # Detect the hot keys for all subsequent joins in a single scan.
        HotKeys.find_each(ratings, [effect.key for effect in effects[:-1]])
    n_ratings = sums.stats["n_ratings"]
    worst_case_table = sums.where(F.lit(True), n_ratings)
    if (
        remaining == [USER, DAY]
        and not fits_broadcast(worst_case_table)
        and _BLOCK_KEYS <= set(ratings.dtypes)
        and not HotKeys.find(ratings, *USER.key).hashes
    ):
        return _extend_in_blocks(model, ratings, n_ratings)
    for effect in remaining:
        model = model.extend(ratings, effect)
    return model


def _lookup_effects(
    user_ids: pa.ChunkedArray, users: pa.Table, items: pa.Table
) -> list:
    return [items[ITEM.column], lookup_values(users, USER.column, user_id=user_ids)]


def _sum_block_residuals(mu: float | None, key: str, block: Block) -> pa.Table:
    """Compute one block's partial aggregates for `residual_sums`."""
    rows, (users,), (items, *labels) = block
    b_i, b_u = _lookup_effects(rows["user_id"], users, items.of(rows))
    pred = pc.add(pc.add(pa.scalar(mu, pa.float64()), b_i), b_u)
    rows = rows.append_column("residual", pc.subtract(rows["rating"], pred)).filter(
        pred.is_valid()
    )
    if labels:
        row_indices, label_names = explode_lists(labels[0].of(rows)["labels"])
        rows = rows.take(row_indices).append_column(key, label_names)
    aggregates = [([], "count_all"), ("residual", "sum"), ("rating", "sum")]
    sums = rows.group_by(["user_id", key], use_threads=False).aggregate(aggregates)
    sums = sums.select(["user_id", key, "count_all", "residual_sum", "rating_sum"])
    return sums.rename_columns(["user_id", key, "n", "residual", "rating"]).sort_by(
        "user_id"
    )


def _extend_in_blocks(
    model: BiasModel, ratings: DataFrame, n_ratings: int
) -> BiasModel:
    """Add the user and day effects in one pass. Requires that no hot user spans several blocks."""
    n_blocks = choose_num_blocks(ratings.sparkSession, n_ratings, _ROWS_PER_BLOCK)
    residuals = model.score(ratings).select("user_id", "day", "residual")
    bucketed = with_user_block(residuals, HotKeys.find(ratings, *USER.key), n_blocks)
    fitted = PackedBlocks(bucketed, n_blocks).apply(
        partial(_fit_block, model.lam), _BLOCK_SCHEMA
    )
    is_user = F.isnull("is_day")
    stored = materialize(fitted, *USER.key, n_users=F.count_if(is_user))
    users = stored.where(is_user, stored.stats["n_users"]).select("n", USER.column)
    b_t = shrunk_mean(F.sum("total"), F.sum("n"), model.lam).alias(DAY.column)
    days = stored.frame.where("is_day").groupBy("day").agg(F.sum("n").alias("n"), b_t)
    return replace(
        model, tables={**model.tables, USER: users, DAY: materialize(days, "day")}
    )


def _fit_block(lam: float, block: pa.Table) -> pa.Table:
    """Fit a block's user effects, then sum the remaining residuals by day."""

    def sum_residuals_by(key: str, table: pa.Table) -> tuple[pa.ChunkedArray, ...]:
        aggregates = [([], "count_all"), ("residual", "sum")]
        sums = table.group_by(key, use_threads=False).aggregate(aggregates)
        return sums[key], sums["count_all"], sums["residual_sum"]

    user_ids, n, total = sum_residuals_by("user_id", block)
    users = pa.table(
        {"user_id": user_ids, "n": n, "b_u": pc.divide(total, pc.add(n, lam))}
    )
    b_u = users["b_u"].take(pc.index_in(block["user_id"], user_ids, skip_nulls=True))
    residuals = pa.table(
        {"day": block["day"], "residual": pc.subtract(block["residual"], b_u)}
    )
    day, n, total = sum_residuals_by("day", residuals.filter(b_u.is_valid()))
    days = pa.table(
        {"day": day, "n": n, "total": total, "is_day": pa.repeat(True, len(day))}
    )
    return pa.concat_tables([users, days], promote_options="default")
