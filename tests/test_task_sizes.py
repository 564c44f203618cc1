import pytest
from pyspark.sql import functions as F

from halfstar.operators import joins
from halfstar.storage.scratch import materialize


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("key", ["id % 5000", "if(id % 5 = 0, 7, id % 5000)"])
def test_large_lookup_uses_more_partitions_than_session_default(
    spark, monkeypatch, key
):
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 2_000)
    lookup_table = materialize(
        spark.range(4000).selectExpr("id AS key", "id * 2 AS value"), "key"
    )
    df = spark.range(60_000).selectExpr("id", f"{key} AS key")
    joined = (
        joins.lookup(df, lookup_table)
        .withColumn("task", F.spark_partition_id())
        .toPandas()
    )
    assert len(joined) == 60_000 and joined.task.nunique() > 20
    assert joined.value.equals((joined.key * 2).where(joined.key < 4000))
