"""Item and user effects, updated incrementally from running sums in Spark's state store."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from halfstar.functions.numeric import shrunk_mean
from halfstar.models.bias import (
    DEFAULT_LAM,
    ITEM,
    ITEM_USER,
    USER,
    BiasModel,
    FitMethod,
)
from halfstar.models.store import pinned_version, read_model
from halfstar.operators.cleaning import USER_ITEM_KEY, filter_usable
from halfstar.operators.joins import fits_broadcast, get_shuffle_partitions
from halfstar.operators.merging import sum_by
from halfstar.storage.folders import Folder
from halfstar.storage.incremental import KeyedTable
from halfstar.storage.scratch import to_scratch_buckets
from halfstar.storage.versions import Versions
from halfstar.streaming.job import FeedJob

# The latest rating for a user-item pair is the one that sorts last by these columns.
_RECENCY_COLUMNS = ("ts", "event_id", "rating")
_RATING_DTYPE = np.dtype(
    [
        (name, "<f8" if name == "rating" else "<i8")
        for name in (*USER_ITEM_KEY, *_RECENCY_COLUMNS)
    ]
)

# State takes 40 bytes per user-item pair: 2.4 MB per shard for a billion pairs in total.
N_SHARDS = 16_384


class ItemEffects(FeedJob):
    """Maintains item effects using only the latest rating for each user-item pair.

    The first stateful operator stores the latest ratings and emits deltas; the second sums those
    deltas by item. Every batch shifts the global mean and therefore every effect, so the job stores
    the sums, which change only for the items in the batch, and `read` derives the effects.

    Ratings are hashed into `n_shards` state entries, because accessing an entry costs far more
    than merging a rating into it. The shard count is fixed when the job first starts.
    """

    # Spark's correctness check rejects chained stateful operators because the first might emit rows
    # behind the watermark. This job has no watermark, so the check can be disabled.
    settings = {
        **FeedJob.settings,
        "spark.sql.streaming.statefulOperator.checkCorrectness.enabled": "false",
    }

    def __init__(
        self, output: Folder, lam: float = DEFAULT_LAM, n_shards: int = N_SHARDS
    ):
        super().__init__(output)
        self.lam = lam
        self.n_shards = n_shards
        self.sums = KeyedTable(
            output / "sums", "item_id long, n long, total double", ["item_id"]
        )

    def prepare(self, feed_df: DataFrame) -> DataFrame:
        layout = Versions(self.output / "shards").publish_once(
            "layout", lambda folder: folder.write_json("n_shards.json", self.n_shards)
        )
        shard = F.pmod(
            F.xxhash64(*USER_ITEM_KEY), F.lit(layout.read_json("n_shards.json"))
        ).alias("shard")
        # A redelivered event is never newer than the stored rating, so skip deduplication by id.
        by_shard = (
            filter_usable(feed_df)
            .select(shard, *USER_ITEM_KEY, *_RECENCY_COLUMNS)
            .groupBy("shard")
        )
        deltas_df = by_shard.applyInPandasWithState(
            _upsert_ratings,
            outputStructType=self.sums.schema,
            stateStructType="ratings binary",
            outputMode="append",
            timeoutConf=GroupStateTimeout.NoTimeout,
        )
        return sum_by(deltas_df, "item_id")

    def apply(self, batch_df: DataFrame, tag: str) -> None:
        self.sums.upsert(batch_df, tag)

    def read(self) -> DataFrame:
        sums_df = self.sums.read()
        n = F.col("n")
        total = F.col("total")
        mu = sums_df.agg(F.sum(total) / F.sum(n)).first()[0]
        b_i = shrunk_mean(total - n * mu, n, self.lam)
        return sums_df.select(
            "item_id", n, (total / n).alias("avg_rating"), b_i.alias("b_i")
        )


class UserEffects(FeedJob):
    """Updates a saved model's user effects, keeping its global mean and item effects fixed.

    The first batch seeds the state with the model's users. Each user's residual sum is recovered
    from their effect, which is only possible if the item effects were fitted first and the user
    effects second. Other models are rejected.
    """

    def __init__(self, output: Folder, model_folder: Folder):
        super().__init__(output)
        self._saved = pinned_version(
            model_folder, output / "pinned_model", _require_user_sums
        )
        self.model = read_model(self._saved)
        schema = "user_id long, n_old long, n_new long, b_u double"
        self.users = KeyedTable(output / "users", schema, ["user_id"])

    def prepare(self, feed_df: DataFrame) -> DataFrame:
        reader = self.spark.readStream.schema(self.model.tables[USER].frame.schema)
        initial_sums_df = reader.parquet((self._saved / USER.kind).path).selectExpr(
            "user_id",
            "n AS n_old",
            "0L AS n_new",
            f"b_u * (n + {self.model.lam}D) AS total",
        )
        residual = F.col("rating") - self.model.mu - F.zeroifnull(ITEM.column)
        events_df = (
            super().prepare(feed_df).join(self._item_effects(), "item_id", "left")
        )
        events_df = events_df.select(
            "user_id",
            F.lit(0).alias("n_old"),
            F.lit(1).alias("n_new"),
            residual.alias("total"),
        )
        return sum_by(initial_sums_df.unionByName(events_df), "user_id")

    def apply(self, batch_df: DataFrame, tag: str) -> None:
        b_u = shrunk_mean(
            F.col("total"), F.col("n_old") + F.col("n_new"), self.model.lam
        )
        self.users.upsert(batch_df.withColumn("b_u", b_u), tag)

    def read(self) -> DataFrame:
        """Return users with streamed events. The `users` table also contains all other users."""
        return self.users.read().where("n_new > 0")

    def _item_effects(self) -> DataFrame:
        """Return the item effects, broadcast or bucketed to avoid shuffling them in each batch."""
        items = self.model.tables[ITEM].select(ITEM.column)
        if fits_broadcast(items):
            return F.broadcast(items.frame)
        return to_scratch_buckets(
            items.frame, get_shuffle_partitions(self.spark), "item_id"
        )


def _upsert_ratings(
    shard: tuple[int], chunks: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Upsert events into a shard's latest ratings and yield deltas to the item counts and sums."""
    stored = np.frombuffer(state.get[0] if state.exists else b"", _RATING_DTYPE)
    deltas = []
    for chunk in chunks:
        events = np.empty(len(chunk), _RATING_DTYPE)
        for name in _RATING_DTYPE.names:
            events[name] = chunk[name].to_numpy()
        is_affected = np.isin(stored["user_id"], events["user_id"])
        candidates = np.concatenate([events, stored[is_affected]])
        # The sort is stable, so a stored rating sorts after any redelivered duplicate.
        order = np.lexsort([candidates[name] for name in reversed(_RATING_DTYPE.names)])
        candidates, was_latest = candidates[order], order >= len(events)
        is_latest = np.append(
            candidates[USER_ITEM_KEY][1:] != candidates[USER_ITEM_KEY][:-1], True
        )
        stored = np.concatenate([stored[~is_affected], candidates[is_latest]])
        signs = is_latest.astype(np.int64) - was_latest
        deltas.append((candidates[signs != 0], signs[signs != 0]))
    changed, n = map(np.concatenate, zip(*deltas, strict=True))
    if len(changed):
        state.update((stored.tobytes(),))
        yield pd.DataFrame(
            {"item_id": changed["item_id"], "n": n, "total": n * changed["rating"]}
        )


def _require_user_sums(model: BiasModel) -> None:
    if model.fitting == FitMethod.JOINT or tuple(model.tables)[:2] != ITEM_USER:
        raise ValueError(
            f"cannot carry on the user effects of {model.fitting} {model.method}"
        )
