"""Shuffle numeric rows as compressed columnar payloads rather than individual Spark rows.

A payload splits each column into byte planes: the first byte of every value, then the second, and
so on. Most planes have low entropy, so a packed row is a fraction of the size of a Spark row.
The encoding is lossless.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

# Approximate number of rows a task buffers before encoding them into payloads.
ROWS_PER_CHUNK = 500_000

_COUNT_BYTES = 4
_CODEC = "zstd"
_STORAGE_TYPES = {pa.date32(): pa.int32(), pa.bool_(): pa.int8()}


def pack(columns: Sequence[np.ndarray]) -> bytes:
    """Encode equal-length numeric columns as one compressed payload."""
    planes = (
        column.view(np.uint8).reshape(-1, column.itemsize).T.tobytes()
        for column in columns
    )
    compressed = pa.compress(b"".join(planes), _CODEC, asbytes=True)
    return len(columns[0]).to_bytes(_COUNT_BYTES) + compressed


def unpack(payloads: Sequence[bytes], dtypes: Sequence[type]) -> list[np.ndarray]:
    """Decode the payloads and concatenate their columns in order."""
    counts = [int.from_bytes(payload[:_COUNT_BYTES]) for payload in payloads]
    columns = [np.empty(sum(counts), dtype) for dtype in dtypes]
    planes = [
        plane
        for column in columns
        for plane in column.view(np.uint8).reshape(-1, column.itemsize).T
    ]
    start = 0
    for payload, n in zip(payloads, counts, strict=True):
        data = np.frombuffer(
            pa.decompress(payload[_COUNT_BYTES:], n * len(planes), _CODEC), np.uint8
        )
        for plane, segment in zip(planes, data.reshape(len(planes), n), strict=True):
            plane[start : start + n] = segment
        start += n
    return columns


class PackedBlocks:
    """Packed rows of numeric, date and boolean columns, partitioned by their 0-based `block` ID."""

    def __init__(self, rows: DataFrame, n_blocks: int):
        arrow_schema = self._fields = to_arrow_schema(rows.drop("block").schema)

        def encode_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (
                _encode_blocks(chunk, arrow_schema) for chunk in _chunk_batches(batches)
            )

        packed_df = rows.mapInArrow(encode_batches, "block int, piece binary")
        self._blocks = packed_df.repartitionById(n_blocks, "block").groupBy("block")

    def apply(self, func: Callable[[pa.Table], pa.Table], schema: str) -> DataFrame:
        """Apply `func` to the decoded rows of each non-empty block."""
        arrow_schema = self._fields
        return self._blocks.applyInArrow(
            lambda group: func(
                _decode_blocks(group["piece"].to_pylist(), arrow_schema)
            ),
            schema,
        )


def pack_rows(rows: DataFrame) -> DataFrame:
    """Pack rows with numeric and optional non-numeric columns into payloads of one `block` each.

    Numeric columns are encoded in `piece`, and all other columns in `rest`.
    """
    schema = to_arrow_schema(rows.drop("block").schema)
    numeric_schema = _numeric_fields(schema)
    other_cols = [name for name in schema.names if name not in numeric_schema.names]

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _chunk_batches(batches):
            non_numeric = chunk.select(other_cols).combine_chunks()
            payloads = [
                _serialize_ipc(non_numeric.take(indices)) if other_cols else b""
                for indices in _row_indices_by_block(chunk)
            ]
            yield _encode_blocks(chunk, numeric_schema).append_column(
                "rest", pa.array(payloads)
            )

    return rows.mapInArrow(encode_batches, "block int, piece binary, rest binary")


def unpack_rows(records: Sequence[Mapping[str, bytes]], schema: pa.Schema) -> pa.Table:
    """Decode records produced by `pack_rows` into an Arrow table."""
    if not records:
        return schema.empty_table()
    rows = _decode_blocks(
        [record["piece"] for record in records], _numeric_fields(schema)
    )
    if rows.num_columns < len(schema):
        non_numeric = pa.concat_tables(
            _deserialize_ipc(record["rest"]) for record in records
        )
        for name in non_numeric.column_names:
            rows = rows.append_column(
                name, non_numeric[name].cast(schema.field(name).type)
            )
    return rows.select(schema.names)


def _numeric_fields(schema: pa.Schema) -> pa.Schema:
    type_checks = (
        pa.types.is_integer,
        pa.types.is_floating,
        _STORAGE_TYPES.__contains__,
    )
    return pa.schema(
        field for field in schema if any(check(field.type) for check in type_checks)
    )


def _serialize_ipc(rows: pa.Table) -> bytes:
    columns = [
        column.dictionary_encode() if column.type == pa.string() else column
        for column in rows.columns
    ]
    rows, sink = pa.table(columns, rows.column_names), pa.BufferOutputStream()
    with pa.CompressedOutputStream(sink, _CODEC) as stream:
        with pa.ipc.new_stream(stream, rows.schema) as writer:
            writer.write_table(rows)
    return sink.getvalue().to_pybytes()


def _deserialize_ipc(payload: bytes) -> pa.Table:
    return pa.ipc.open_stream(
        pa.CompressedInputStream(pa.BufferReader(payload), _CODEC)
    ).read_all()


def _chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    for first_batch in batches:
        chunk = [first_batch]
        n_rows = first_batch.num_rows
        while n_rows < ROWS_PER_CHUNK and (batch := next(batches, None)) is not None:
            chunk.append(batch)
            n_rows += batch.num_rows
        yield pa.Table.from_batches(chunk)


def _row_indices_by_block(rows: pa.Table) -> list[np.ndarray]:
    block_ids = rows["block"].to_numpy()
    order = np.argsort(
        block_ids.astype(np.min_scalar_type(block_ids.max())), kind="stable"
    )
    return np.split(order, np.flatnonzero(np.diff(block_ids[order])) + 1)


def _encode_blocks(rows: pa.Table, schema: pa.Schema) -> pa.RecordBatch:
    columns = []
    for field in schema:
        values = rows[field.name].cast(_STORAGE_TYPES.get(field.type, field.type))
        columns += [values.fill_null(0).to_numpy(), values.is_null().to_numpy()]
    block_ids = rows["block"].to_numpy()
    block_indices = _row_indices_by_block(rows)
    payloads = [
        pack([column[indices] for column in columns]) for indices in block_indices
    ]
    return pa.record_batch(
        {
            "block": block_ids[[indices[0] for indices in block_indices]],
            "piece": payloads,
        }
    )


def _decode_blocks(payloads: Sequence[bytes], schema: pa.Schema) -> pa.Table:
    storage_dtypes = [
        _STORAGE_TYPES.get(arrow_type, arrow_type).to_pandas_dtype()
        for arrow_type in schema.types
    ]
    buffers = unpack(
        payloads,
        [dtype for value_dtype in storage_dtypes for dtype in (value_dtype, bool)],
    )
    columns = zip(buffers[::2], buffers[1::2], schema.types, strict=True)
    arrays = [
        pa.array(values, mask=is_null).cast(arrow_type)
        for values, is_null, arrow_type in columns
    ]
    return pa.table(arrays, schema.names)
