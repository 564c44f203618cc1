"""Helpers for building small test inputs and comparing results."""

import io
import warnings
import zipfile
from contextlib import contextmanager, suppress
from pathlib import Path
from types import SimpleNamespace

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from py4j.protocol import Py4JJavaError

from halfstar.operators.cleaning import filter_usable
from halfstar.sources.tables import RATING_SCHEMA, TABLE_SCHEMAS
from halfstar.storage.folders import Folder
from halfstar.storage.scratch import create_local_df

DAY = 86_400

# Disable automatic broadcast joins and partition coalescing so Spark plans as for large tables.
LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

ARROW_TYPES = {
    "long": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
}


def make_ratings_df(spark, rows):
    """Build a DataFrame of valid ratings from (user, item, rating, timestamp) tuples."""
    return filter_usable(create_local_df(spark, rows, RATING_SCHEMA))


def make_random_ratings(spark, n_rows, hot_share=0.0):
    """Generate ratings for 3,000 users and 30 movies on 40 days spread over 11 years.

    `hot_share` is the fraction of rows assigned to user 0 to simulate key skew.
    """
    rng = np.random.default_rng(n_rows)
    users = rng.integers(3000, size=n_rows) * (rng.random(n_rows) >= hot_share)
    items, half_stars, days = (rng.integers(n, size=n_rows) for n in (30, 10, 40))
    columns = (
        values.tolist()
        for values in (users, items, (half_stars + 1) / 2, days * 100 * DAY)
    )
    return make_ratings_df(spark, list(zip(*columns, strict=True)))


def write_table(folder, name, rows, file_name=None):
    """Write tuples to Parquet using the schema of the named input table."""
    fields = [field.split() for field in TABLE_SCHEMAS[name].split(", ")]
    schema = pa.schema({column: ARROW_TYPES[dtype] for column, dtype in fields})
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    Path(folder).mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(records, schema), f"{folder}/{file_name or name}.parquet"
    )


def make_zip(members, compression=zipfile.ZIP_DEFLATED):
    """Build a ZIP archive from a mapping, or from (name, content) pairs to allow duplicate names."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(
        buffer, "w", compression
    ) as archive, warnings.catch_warnings():
        warnings.filterwarnings("ignore", "Duplicate name")
        for name, content in members.items() if isinstance(members, dict) else members:
            archive.writestr(name, content)
    return buffer.getvalue()


def run_sql(statement, data_dir):
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(statement).to_arrow_table()


def collect_sorted_rows(df, *columns):
    """Collect rows as tuples, sorted with nulls first."""
    rows = map(tuple, (df.select(*columns) if columns else df).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def assert_same_table(actual, expected):
    """Assert equal columns, types and rows, ignoring row order, with a float tolerance of 1e-9."""
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    exact_columns = [name for name in actual.column_names if name not in float_columns]
    sort_keys = [(name, "ascending") for name in exact_columns + float_columns]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in exact_columns:
        assert actual[name].to_pylist() == expected[name].to_pylist(), name
    for name in float_columns:
        assert actual[name].is_null().equals(expected[name].is_null()), name
        np.testing.assert_allclose(
            actual[name], expected[name], 1e-9, 1e-9, err_msg=name
        )


def get_physical_plan(df, capsys):
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


@contextmanager
def counting_rows(spark):
    """Count the rows that Spark tasks read, write and shuffle inside the `with` block."""
    sc = spark.sparkContext
    metrics = SimpleNamespace()
    first_stage = sc._jsc.sc().dagScheduler().nextStageId()
    yield metrics
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    stages = []
    for stage_id in range(first_stage, sc._jsc.sc().dagScheduler().nextStageId()):
        # In a long session the status store evicts skipped stages first; they processed no rows.
        with suppress(Py4JJavaError):
            stages.append(sc._jsc.sc().statusStore().lastStageAttempt(stage_id))
    metrics.read = sum(stage.inputRecords() for stage in stages)
    metrics.written = sum(stage.outputRecords() for stage in stages)
    metrics.shuffled = sum(stage.shuffleWriteRecords() for stage in stages)
    metrics.shuffled_bytes = sum(stage.shuffleWriteBytes() for stage in stages)
    metrics.tasks = sum(stage.numCompleteTasks() for stage in stages)


class SimulatedStop(Exception):
    """Raised to simulate a job being killed."""


def inject_write_failure(monkeypatch, path_part, methods=("write", "write_buckets")):
    """Make the next table write to a matching path fail after its files are written."""
    pending_failures = [path_part]

    def wrap_with_failure(original_write):
        def write(folder, *args, **kwargs):
            result = original_write(folder, *args, **kwargs)
            if pending_failures and path_part in folder.path:
                raise SimulatedStop(pending_failures.pop())
            return result

        return write

    for name in methods:
        monkeypatch.setattr(Folder, name, wrap_with_failure(getattr(Folder, name)))
