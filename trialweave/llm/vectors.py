"""Integer vector utilities: block serialization, block joins and exact inner products."""

import io
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    forall,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from trialweave.functions.base import ColumnOrName, as_column

# Type for scores that may overflow a long. Their magnitude is clipped to WIDE_LIMIT.
WIDE_SCORE_TYPE = "decimal(32, 0)"
WIDE_LIMIT = 10**30

# Inner products below this magnitude cannot overflow 64 bits.
NARROW_LIMIT = 2**61

# Target number of tiles per task, unless that would leave cores idle or create too many tasks.
TILES_PER_TASK = 32
_MAX_TASKS = 100_000


def quantize(vector: ColumnOrName, scale: int) -> Column:
    """Multiply each component by ``scale`` and round down to a long.

    Return null if any component is null, NaN, infinite or too large for a long once scaled.
    """
    vector = as_column(vector).cast("array<double>")
    in_range = forall(vector, lambda x: F.abs(x * scale) < 2.0**63)
    return when(in_range, transform(vector, lambda x: floor(x * scale)))


def deduplicate_vectors(df: DataFrame, *integer_cols: str) -> DataFrame:
    """Drop rows with nulls, then keep the maximum (``vector``, ``integer_cols``) per ``vec_id``."""
    column_types = {
        "vec_id": "long",
        "vector": "array<long>",
        **dict.fromkeys(integer_cols, "long"),
    }
    non_null_df = df.select(
        *[col(name).cast(dtype) for name, dtype in column_types.items()]
    ).dropna()
    return (
        non_null_df.filter(forall("vector", lambda component: component.isNotNull()))
        .groupBy("vec_id")
        .agg(F.max(struct("vector", *integer_cols)).alias("row"))
        .select("vec_id", "row.*")
    )


def assign_block(id_col: str, n_blocks: int) -> Column:
    """Hash-partition ids into ``n_blocks`` blocks of roughly equal size."""
    return pmod(xxhash64(id_col), lit(n_blocks))


def to_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Return a zero-padded matrix with one row per vector, downcast to int16 if lossless."""
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=0)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    downcast = matrix.astype(np.int16)
    return downcast if np.array_equal(matrix, downcast) else matrix


def norms(matrix: np.ndarray) -> np.ndarray:
    """Return the Euclidean norm of each row."""
    return np.sqrt(np.einsum("ij,ij->i", matrix, matrix, dtype=float))


def pack(*arrays: np.ndarray) -> bytes:
    """Serialize arrays into a single binary value."""
    stream = io.BytesIO()
    for array in arrays:
        np.save(stream, array)
    return stream.getvalue()


def unpack_arrays(packed: pa.BinaryScalar) -> Iterator[np.ndarray]:
    """Deserialize the arrays written by :func:`pack`."""
    data = packed.as_py()
    stream = io.BytesIO(data)
    while stream.tell() < len(data):
        yield np.load(stream)


def join_tiles(
    tiles: DataFrame, blocks: DataFrame, n_query_blocks: int, n_blocks: int
) -> DataFrame:
    """Join each tile (``query_block``, ``block``) to its ``block`` of candidates.

    The join key (``lane``) is the block salted by query block, and the candidates are replicated
    for each salt. The partition count is set from the number of lanes, because Spark would size
    partitions by bytes, which is a poor estimate of the compute cost.
    """
    n_cores = tiles.sparkSession.sparkContext.defaultParallelism
    n_salts = min(
        max(-(-n_query_blocks // TILES_PER_TASK), -(-n_cores // n_blocks)),
        n_query_blocks,
    )
    n_partitions = min(n_blocks * n_salts, _MAX_TASKS)
    base_key = col("block").cast("long") * n_salts
    tiles = tiles.withColumn("lane", base_key + col("query_block") % n_salts).drop(
        "block"
    )
    blocks = blocks.withColumn(
        "lane", explode(sequence(base_key, base_key + n_salts - 1))
    )
    tiles, blocks = (df.repartition(n_partitions, "lane") for df in (tiles, blocks))
    return tiles.join(blocks.hint("merge"), "lane").drop("lane")


class InnerProducts:
    """Computes inner products between the rows of two matrices, using the fastest exact dtype."""

    def __init__(self, left: np.ndarray, right: np.ndarray):
        width = min(left.shape[1], right.shape[1])
        left, right = left[:, :width], right[:, :width]
        bound = norms(left).max(initial=0) * norms(right).max(initial=0)
        dtype_limits = {
            np.float32: 2**23,
            np.float64: 2**52,
            np.int64: NARROW_LIMIT,
            object: np.inf,
        }
        exact_dtype = next(
            dtype for dtype, limit in dtype_limits.items() if bound < limit
        )
        self._left = left.astype(exact_dtype)
        self._right = right.astype(exact_dtype)
        self._is_wide = exact_dtype is object
        self.width = width
        self.below_all = -2 * (WIDE_LIMIT if self._is_wide else NARROW_LIMIT)

    def all_pairs(
        self, left_indices: np.ndarray, right_indices: np.ndarray | slice = slice(None)
    ) -> np.ndarray:
        """Score every selected left row against every selected right row."""
        return self._as_scores(self._left[left_indices] @ self._right[right_indices].T)

    def pairs(self, left_indices: np.ndarray, right_indices: np.ndarray) -> np.ndarray:
        """Score each selected left row against the corresponding selected right row."""
        return self._as_scores(
            (self._left[left_indices] * self._right[right_indices]).sum(axis=1)
        )

    def comparable(self, thresholds: pa.Array) -> np.ndarray:
        """Convert ``thresholds`` to a NumPy array, preserving how they compare with the scores."""
        if pa.types.is_integer(thresholds.type) and not self._is_wide:
            return thresholds.to_numpy().copy()
        thresholds = np.array(
            [int(threshold) for threshold in thresholds.to_pylist()], object
        )
        if self._is_wide:
            return thresholds
        return thresholds.clip(self.below_all + 1, -self.below_all).astype(np.int64)

    def _as_scores(self, products: np.ndarray) -> np.ndarray:
        return (
            products.clip(-WIDE_LIMIT, WIDE_LIMIT)
            if self._is_wide
            else products.astype(np.int64)
        )


def wide_scores(scores: np.ndarray) -> pa.Array:
    """Convert scores to an Arrow array matching ``WIDE_SCORE_TYPE``."""
    decimal_type = pa.decimal128(32, 0)
    return (
        pa.array(list(scores), decimal_type)
        if scores.dtype == object
        else pa.array(scores).cast(decimal_type)
    )
