"""Monitoring of a saved model's prediction error on incoming ratings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.models.store import load_pinned_model
from halfstar.operators.merging import sum_by
from halfstar.sources.tables import EVENT_SCHEMA
from halfstar.storage.folders import Folder
from halfstar.storage.incremental import AppendTable, KeyedTable
from halfstar.storage.scratch import to_scratch
from halfstar.streaming.job import FeedJob


class ErrorMonitor(FeedJob):
    """Writes each event's prediction, and tracks errors and cold starts by received date."""

    def __init__(self, output: Folder, model_folder: Folder):
        super().__init__(output)
        self.model = load_pinned_model(model_folder, output / "pinned_model")
        self.predictions = AppendTable(
            output / "predictions", f"{EVENT_SCHEMA}, pred double"
        )
        self.days = KeyedTable(
            output / "daily_errors",
            "received_date date, n_scored long, n_cold long, errors double, squares double",
            ["received_date"],
        )

    def apply(self, batch_df: DataFrame, tag: str) -> None:
        predictions_df = to_scratch(self.model.predict(batch_df))
        self.predictions.append(predictions_df.where(F.isnotnull("pred")), tag)
        # With one row per day, this table is small enough to overwrite in full.
        daily_df = self.days.read().unionByName(_aggregate_daily_errors(predictions_df))
        self.days.replace(sum_by(daily_df, "received_date"), tag)

    def read(self) -> DataFrame:
        return self.days.read().select(
            "received_date",
            "n_scored",
            "n_cold",
            F.try_divide("errors", "n_scored").alias("bias"),
            F.sqrt(F.try_divide("squares", "n_scored")).alias("rmse"),
        )


def _aggregate_daily_errors(predictions_df: DataFrame) -> DataFrame:
    error = F.col("pred") - F.col("rating")
    return predictions_df.groupBy(
        F.col("received_at").cast("date").alias("received_date")
    ).agg(
        F.count("pred").alias("n_scored"),
        F.count_if(F.isnull("pred")).alias("n_cold"),
        F.sum(error).alias("errors"),
        F.sum(error * error).alias("squares"),
    )
