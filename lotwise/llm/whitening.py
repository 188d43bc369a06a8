"""PCA whitening: project embeddings onto their principal components and scale each component to unit variance.

The covariance matrix is never materialised. Vectors are written once as dense blocks, and each bidiagonalisation step
makes one pass over the blocks and collects only a few vectors to the driver.
"""

import json
from collections.abc import Callable, Iterator
from dataclasses import asdict, dataclass
from functools import partial
from io import BytesIO
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    arrow_udf,
    coalesce,
    col,
    concat,
    forall,
    lit,
    size,
    when,
)

from lotwise.llm.columns import unwrap_row, wrap_row
from lotwise.llm.lanczos import leading_singular_pairs
from lotwise.runtime.files import SharedPath
from lotwise.runtime.scratch import Scratch

_ENTRIES_PER_BLOCK = 1 << 16
_ENTRIES_PER_TASK = 1 << 25


def is_valid_vector(vector: Column) -> Column:
    """Return whether the vector is non-null and all its entries are finite numbers. The result is never null."""
    return coalesce(
        forall(vector, lambda entry: F.abs(entry.cast("double")) < float("inf")),
        lit(False),
    )


def resize_vector(vector: Column, dimensions: int) -> Column:
    """Zero-pad or truncate the vector to `dimensions` entries."""
    resized = F.slice(
        concat(vector, array_repeat(lit(0).cast("byte"), dimensions)), 1, dimensions
    )
    return when(size(vector) == dimensions, vector).otherwise(resized)


def _to_matrix(vectors: pa.Array, dimensions: int) -> np.ndarray:
    """Return a matrix with one row per non-null vector."""
    return (
        vectors.flatten()
        .to_numpy()
        .reshape(len(vectors) - vectors.null_count, dimensions)
    )


@dataclass(frozen=True)
class WhiteningModel:
    """A whitening transform fitted on `count` distinct vectors whose sum is `total`.

    `components` holds unit-norm rows, in descending order of their standard `deviations`. `variance` is the total
    variance across all dimensions. `identity_error` is the maximum absolute difference between the measured covariance
    of the whitened vectors and the identity matrix.
    """

    count: int
    total: np.ndarray
    components: np.ndarray
    deviations: np.ndarray
    variance: float
    identity_error: float

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.deviations**2 / self.variance

    def whitened(self, vector: Column) -> Column:
        """Centre a vector, project it onto the components and scale to unit variance. Returns null if it is invalid."""
        mean = self.total / max(self.count, 1)
        whitening_matrix = self.components.T / self.deviations

        @arrow_udf("array<double>")
        def project(vectors: pa.Array) -> pa.Array:
            coordinates = (_to_matrix(vectors, len(mean)) - mean) @ whitening_matrix
            row_offsets = np.cumsum(
                np.append(0, vectors.is_valid().to_numpy(zero_copy_only=False))
            )
            offsets = pa.array(row_offsets * whitening_matrix.shape[1], pa.int32())
            return pa.ListArray.from_arrays(
                offsets, coordinates.ravel(), mask=vectors.is_null()
            )

        return project(when(is_valid_vector(vector), resize_vector(vector, len(mean))))


def _serialize_blocks(
    batches: Iterator[pa.RecordBatch], dimensions: int
) -> Iterator[pa.RecordBatch]:
    """Serialize blocks of rows in NumPy's `.npy` format. Integers are downcast to the smallest dtype that fits."""
    rows_per_block = max(1, _ENTRIES_PER_BLOCK // max(dimensions, 1))
    for matrix in (_to_matrix(batch["vector"], dimensions) for batch in batches):
        for rows in np.split(
            matrix, range(rows_per_block, len(matrix), rows_per_block)
        ):
            if rows.dtype.kind == "i":
                rows = rows.astype(
                    np.min_scalar_type(min(rows.min(initial=0), ~rows.max(initial=0)))
                )
            np.save(block := BytesIO(), rows)
            yield pa.record_batch({"rows": [len(rows)], "block": [block.getvalue()]})


def _sum_over_blocks(
    blocks: DataFrame,
    centre: np.ndarray,
    reduce_rows: Callable[[np.ndarray], np.ndarray],
) -> np.ndarray:
    """Sum `reduce_rows` over each block's centred rows. Spark aggregates the per-partition sums element-wise."""
    zero_value = reduce_rows(np.zeros((0, len(centre))))

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matrices = (
            np.load(BytesIO(block.as_py()))
            for batch in batches
            for block in batch["block"]
        )
        total = sum((reduce_rows(rows - centre) for rows in matrices), zero_value)
        yield pa.record_batch({"cell": np.arange(total.size), "value": total.ravel()})

    sums_df = (
        blocks.select("block")
        .mapInArrow(sum_partition, "cell long, value double")
        .groupBy("cell")
        .sum("value")
    )
    return np.array([value for _, value in sorted(sums_df.collect())]).reshape(
        zero_value.shape
    )


def _compute_scatter_products(
    blocks: DataFrame, mean: np.ndarray, combinations: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    def compute_block_products(rows: np.ndarray) -> np.ndarray:
        projections = combinations @ rows.T
        return np.column_stack([np.square(projections).sum(axis=1), projections @ rows])

    sums = _sum_over_blocks(blocks, mean, compute_block_products)
    return sums[:, 0], sums[:, 1:]


def _compute_whitening_error(
    blocks: DataFrame, mean: np.ndarray, whitening_matrix: np.ndarray, count: int
) -> float:
    def compute_scatter(rows: np.ndarray) -> np.ndarray:
        whitened = rows @ whitening_matrix
        return whitened.T @ whitened

    return float(
        np.abs(
            _sum_over_blocks(blocks, mean, compute_scatter) / count
            - np.eye(whitening_matrix.shape[1])
        ).max(initial=0)
    )


def fit_whitening(
    rows: DataFrame, components: int, column: str = "embedding"
) -> WhiteningModel:
    """Fit the leading principal components on all valid vectors in a column, without sampling.

    Vectors are deduplicated first so that duplicates do not bias the components. Vectors that are null or contain a
    null, NaN or infinity are skipped. Shorter vectors, including empty ones, are zero-padded to the maximum length.
    Uses the population covariance. Zero-variance directions are dropped, so the model may have fewer components than
    requested, and has none if there are fewer than two distinct vectors. Components with equal variance form an
    arbitrary orthogonal basis of their subspace.
    """
    vectors_df = rows.select(col(column).alias("vector")).filter(
        is_valid_vector(col("vector"))
    )
    dimensions = vectors_df.agg(F.max(size("vector"))).first()[0] or 0
    observation = Observation()
    distinct_df = vectors_df.select(
        resize_vector(col("vector"), dimensions).alias("vector")
    ).distinct()
    serialized_df = distinct_df.mapInArrow(
        partial(_serialize_blocks, dimensions=dimensions), "rows long, block binary"
    )
    with Scratch(rows.sparkSession) as scratch:
        blocks_df = scratch.keep(
            serialized_df.observe(observation, F.sum("rows").alias("count"))
        )
        if not (count := observation.get["count"]):
            return WhiteningModel(
                0, np.zeros(0), np.zeros((0, 0)), np.zeros(0), 0.0, 0.0
            )
        blocks_df = blocks_df.coalesce(
            ceil((count * dimensions + 1) / _ENTRIES_PER_TASK)
        )
        total = _sum_over_blocks(
            blocks_df, np.zeros(dimensions), partial(np.sum, axis=0)
        )
        mean = total / count
        sum_squares = float(
            _sum_over_blocks(blocks_df, mean, lambda centred: np.square(centred).sum())
        )
        singular_values, directions = leading_singular_pairs(
            partial(_compute_scatter_products, blocks_df, mean),
            dimensions,
            sum_squares,
            components,
        )
        stddevs = singular_values / np.sqrt(count)
        error = _compute_whitening_error(blocks_df, mean, directions.T / stddevs, count)
    return WhiteningModel(count, total, directions, stddevs, sum_squares / count, error)


def whiten(
    rows: DataFrame, model: WhiteningModel, column: str = "embedding"
) -> DataFrame:
    """Drop rows with invalid vectors and add a `whitened` column. Preserves duplicates and requires no shuffle."""
    vector = col("row")[column]
    return unwrap_row(
        wrap_row(rows).filter(is_valid_vector(vector)), whitened=model.whitened(vector)
    )


def save_whitening(spark: SparkSession, model: WhiteningModel, location: str) -> None:
    """Save the model as a single JSON file at full precision. Raises FileExistsError if the file already exists.

    Coordinates from different fits are not comparable, so new vectors, such as search query embeddings, must be
    whitened with the saved model.
    """
    SharedPath(spark, location).publish_text(
        json.dumps(asdict(model), default=np.ndarray.tolist)
    )


def load_whitening(spark: SparkSession, location: str) -> WhiteningModel:
    """Load a model saved by `save_whitening`. Raises FileNotFoundError if the file does not exist."""
    fields = json.loads(SharedPath(spark, location).read_text())
    total = np.array(fields.pop("total"), float)
    stddevs = np.array(fields.pop("deviations"), float)
    components = np.reshape(fields.pop("components"), (len(stddevs), len(total)))
    return WhiteningModel(
        total=total, components=components, deviations=stddevs, **fields
    )
