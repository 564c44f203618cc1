"""Short dense vectors held in `array<double>` columns.

Element-wise arithmetic is spelled out per index as SQL text. That keeps it in generated code,
where Spark's array lambdas would be interpreted. Matrix products run in NumPy on Arrow batches.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def array_from_exprs(exprs: Iterable[str]) -> Column:
    """Build an array column from SQL expressions, which may be aggregates."""
    return F.expr(f"array({', '.join(exprs)})")


def dot(left: str, right: str, dim: int) -> Column:
    """Return the dot product of two vector columns."""
    return F.expr(" + ".join(f"{left}[{k}] * {right}[{k}]" for k in range(dim)))


def noise_sql(key: str, index: int) -> str:
    """Build SQL for a pseudorandom number in [-1, 1], determined only by `key` and `index`."""
    return f"(xxhash64({key}, {index}) / pow(2, 63))"


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow column of equal-length vectors to a matrix, one vector per row."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def from_matrix(matrix: np.ndarray) -> pa.Array:
    """Convert the rows of a matrix to an Arrow column of vectors."""
    n_rows, dim = matrix.shape
    offsets = np.arange(n_rows + 1, dtype=np.int32) * dim
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def multiply_by_matrix(vector_col: str, matrix: np.ndarray) -> Column:
    """Multiply each row vector by a small constant matrix."""

    @F.arrow_udf("array<double>")
    def multiply(vectors: pa.Array) -> pa.Array:
        return from_matrix(to_matrix(vectors) @ matrix)

    return multiply(vector_col)


def gram_matrix(df: DataFrame, vector_col: str, dim: int) -> np.ndarray:
    """Compute the Gram matrix: the sum of each vector's outer product with itself."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((dim, dim))
        for batch in batches:
            matrix = to_matrix(batch[vector_col])
            total += matrix.T @ matrix
        yield pa.record_batch({"cell": np.arange(total.size), "value": total.ravel()})

    partial_sums_df = df.select(vector_col).mapInArrow(
        sum_partition, "cell long, value double"
    )
    cells = partial_sums_df.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    gram = np.zeros(dim * dim)
    gram[cells["cell"].to_numpy()] = cells["value"].to_numpy()
    return gram.reshape(dim, dim)
