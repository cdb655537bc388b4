"""PCA whitening: project embeddings onto their principal components and scale to unit variance.

Each partition computes the eigendecomposition for its vectors using rank-one updates, and the
results are tree-reduced the same way. A Rayleigh-Ritz pass over the data then removes accumulated
rounding error. Tasks return only arrays of size O(d^2), where d is the embedding dimension.

These operators read the array column ``embedding``. Those that return rows preserve ``vec_id``,
including nulls and duplicates. All other input columns are ignored, regardless of name.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cardsift.llm.ragged import lengths_to_offsets
from cardsift.llm.spectrum import Spectrum
from cardsift.llm.tasks import merge_partitions, sum_partitions
from cardsift.sources.filesystem import escape_glob
from cardsift.sources.frames import create_local_df
from cardsift.sources.scratch import materialize
from cardsift.workers import RecordBatches, map_batches

# Extra dimensions in the Rayleigh-Ritz subspace beyond the requested number of components.
_OVERSAMPLING_DIMENSIONS = 12
# Number of vector entries a task processes at once.
_BLOCK_ENTRIES = 1 << 22
_MODEL_SCHEMA = (
    "count long, origin array<double>, shift array<double>, basis array<double>, "
    "variances array<double>, total_variance double"
)


class WhiteningModel(NamedTuple):
    """A fitted whitening transform. Column ``k`` of ``basis`` has variance ``variances[k]``.

    The mean is stored in two parts, ``origin + shift``, to keep precision for vectors far from zero.
    """

    count: int
    origin: np.ndarray
    shift: np.ndarray
    basis: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.total_variance

    def centre(self, vectors: np.ndarray) -> np.ndarray:
        return vectors - self.origin - self.shift

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        return self.centre(vectors) @ (self.basis / np.sqrt(self.variances))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new Parquet table, so later vectors can map to the same space."""
        values = (value.ravel().tolist() if np.ndim(value) else value for value in self)
        row = dict(zip(self._fields, values, strict=True))
        create_local_df(spark, [row], StructType.fromDDL(_MODEL_SCHEMA)).write.parquet(
            path
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> WhiteningModel:
        """Load a saved model without loss of precision."""
        count, *arrays, total_variance = spark.read.parquet(escape_glob(path)).first()
        origin, shift, basis, variances = map(np.array, arrays)
        basis = basis.reshape(len(origin), len(variances))
        return cls(count, origin, shift, basis, variances, total_variance)


def prepare_valid_vectors(
    embeddings: DataFrame, steps_per_unit: int | None = None
) -> DataFrame:
    """Materialize ``vec_id`` and ``embedding`` for rows that are valid input to this module.

    Drops vectors that are null, empty, or contain a null or non-finite entry. Also drops vectors
    whose length isn't the most common one (ties go to the longest), since they belong to another
    space. With ``steps_per_unit``, each entry ``x`` is quantized to ``floor(steps_per_unit * x)``.
    """
    # Spark orders NaN above infinity, so one comparison rejects both.
    is_finite = F.forall("embedding", lambda x: F.abs(x) < float("inf"))
    df = embeddings.select("vec_id", "embedding").where(
        is_finite & (F.size("embedding") > 0)
    )
    if steps_per_unit:
        quantized = F.transform(
            "embedding", lambda x: F.floor(x.cast("double") * steps_per_unit)
        )
        df = df.withColumn("embedding", quantized)
    df = materialize(df)
    length_counts = df.groupBy(F.size("embedding").alias("length")).count()
    most_common = length_counts.orderBy(F.desc("count"), F.desc("length")).first()
    return df.where(F.size("embedding") == most_common.length) if most_common else df


def fit_whitening(vectors: DataFrame, n_components: int) -> WhiteningModel:
    """Fit the top principal components of materialized, valid vectors using population covariance.

    Every row counts, so deduplicate first if duplicates shouldn't add weight. Zero-variance
    directions are excluded: few distinct vectors or dimensions give fewer components than requested,
    and zero or one vector gives none. Components with equal variance are in arbitrary order. Each
    component's largest-magnitude entry is positive.
    """
    vectors = vectors.select("embedding")
    spectrum = merge_partitions(
        vectors, lambda batches: Spectrum.of(_blocks(batches)), Spectrum.merged
    )
    if spectrum is None:
        return WhiteningModel(
            0, np.zeros(0), np.zeros(0), np.zeros((0, 0)), np.zeros(0), 0.0
        )
    return _refine_eigenpairs(vectors, spectrum, n_components)


def whiten(
    vectors: DataFrame, model: WhiteningModel, keep: Sequence[str] = ("vec_id",)
) -> DataFrame:
    """Return the ``keep`` columns and ``whitened``, an array with one value per component.

    The input needs no prior validation. ``whitened`` is null for vectors that are null, empty,
    contain a null or non-finite entry, or don't match the model's input dimension.
    """
    df = vectors.select(*keep, "embedding")
    width = len(model.variances)
    model_bc = df.sparkSession.sparkContext.broadcast(model)

    def project(batches: RecordBatches) -> RecordBatches:
        for batch in filter(len, batches):
            is_valid, block = _filter_valid_vectors(
                batch["embedding"], len(model_bc.value.origin)
            )
            offsets = lengths_to_offsets(width * is_valid)
            values = model_bc.value.apply(block).ravel()
            whitened = pa.ListArray.from_arrays(
                offsets, values, mask=pa.array(~is_valid)
            )
            yield batch.select(keep).append_column("whitened", whitened)

    return map_batches(
        df, project, _extend_schema(vectors.select(*keep), "whitened array<double>")
    )


def identity_error(vectors: DataFrame, model: WhiteningModel) -> float:
    """Return the maximum absolute difference between the whitened covariance and the identity.

    Measured directly on the materialized vectors. Returns 0 if there are no vectors or components.
    """
    width = len(model.variances)

    def sum_moments(batches: RecordBatches) -> np.ndarray:
        total = np.zeros((width + 1, width + 1))
        for block in _blocks(batches):
            augmented = np.column_stack([model.apply(block), np.ones(len(block))])
            total += augmented.T @ augmented
        return total

    total = sum_partitions(vectors.select("embedding"), sum_moments)
    if not total[-1, -1]:
        return 0.0
    moments = total / total[-1, -1]
    covariance = moments[:-1, :-1] - np.outer(moments[-1, :-1], moments[-1, :-1])
    return float(np.abs(covariance - np.eye(width)).max(initial=0))


def with_exact_deviation(
    vectors: DataFrame, train_df: DataFrame, model: WhiteningModel
) -> DataFrame:
    """Add ``deviation`` to integer vectors: the sum of ``(n * x - S) ** 2`` over the dimensions.

    ``S`` is the sum of the ``n`` vectors in ``train_df``, on which ``model`` was fitted. The result
    is the exact squared distance from their mean times ``n ** 2``, or null on int64 overflow.
    """

    def sum_vectors(batches: RecordBatches) -> np.ndarray:
        batch_sums = (
            _to_embedding_matrix(batch).sum(axis=0) for batch in filter(len, batches)
        )
        return reduce(np.add, batch_sums, np.zeros(len(model.origin), np.int64))

    train_sum = sum_partitions(train_df.select("embedding"), sum_vectors)

    def add_deviation(batches: RecordBatches) -> RecordBatches:
        for batch in filter(len, batches):
            block = _to_embedding_matrix(batch)
            # Integers wrap around, so a result that fits is correct despite intermediate overflow.
            exact = ((model.count * block - train_sum) ** 2).sum(axis=1)
            estimate = ((model.count * model.centre(block)) ** 2).sum(axis=1)
            is_overflow = (exact < 0) | (estimate > 1.5 * 2.0**63)
            yield batch.append_column("deviation", pa.array(exact, mask=is_overflow))

    df = vectors.select("vec_id", "embedding")
    return map_batches(df, add_deviation, _extend_schema(df, "deviation long"))


def _refine_eigenpairs(
    vectors: DataFrame, spectrum: Spectrum, n_components: int
) -> WhiteningModel:
    """Compute the covariance eigenpairs within the leading subspace using Rayleigh-Ritz."""
    origin, count = spectrum.mean, spectrum.count
    subspace = spectrum.vectors[:, -(n_components + _OVERSAMPLING_DIMENSIONS) :]
    dimension, width = subspace.shape

    def sum_moments(batches: RecordBatches) -> np.ndarray:
        total = np.zeros(dimension + 1 + width**2)
        for block in _blocks(batches):
            centred = block - origin
            projected = centred @ subspace
            products = (projected.T @ projected).ravel()
            total += np.concatenate(
                [centred.sum(axis=0), [np.vdot(centred, centred)], products]
            )
        return total

    moments = sum_partitions(vectors, sum_moments) / count
    shift, (mean_sq,), products = np.split(moments, [dimension, dimension + 1])
    covariance = products.reshape(width, width) - np.outer(
        shift @ subspace, shift @ subspace
    )
    variances, eigenvectors = np.linalg.eigh(covariance)
    tolerance = dimension * np.finfo(np.float64).eps * mean_sq
    top_k = np.flatnonzero(variances > tolerance)[::-1][:n_components]
    basis = subspace @ eigenvectors[:, top_k]
    basis *= np.sign(basis[np.abs(basis).argmax(axis=0), np.arange(len(top_k))])
    return WhiteningModel(
        count, origin, shift, basis, variances[top_k], float(mean_sq - shift @ shift)
    )


def _extend_schema(df: DataFrame, columns_ddl: str) -> StructType:
    return StructType([*df.schema, *StructType.fromDDL(columns_ddl)])


def _to_embedding_matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch["embedding"].flatten().to_numpy().reshape(len(batch), -1)


def _filter_valid_vectors(
    vectors: pa.Array, dimension: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the finite vectors of length ``dimension``, and a matrix of those vectors."""
    lengths = pc.list_value_length(vectors).fill_null(0).to_numpy()
    is_valid = (lengths == dimension) & (lengths > 0)
    entries = vectors.filter(is_valid).flatten().to_numpy(zero_copy_only=False)
    block = entries.reshape(is_valid.sum(), dimension)
    is_finite = np.isfinite(block).all(axis=1)
    is_valid[np.flatnonzero(is_valid)] = is_finite
    return is_valid, block[is_finite]


def _blocks(batches: RecordBatches) -> Iterator[np.ndarray]:
    """Yield float64 matrices of about ``_BLOCK_ENTRIES`` entries, without splitting batches."""
    buffer: list[np.ndarray] = []
    for batch in filter(len, batches):
        buffer.append(_to_embedding_matrix(batch))
        if sum(matrix.size for matrix in buffer) >= _BLOCK_ENTRIES:
            yield np.concatenate(buffer, dtype=np.float64)
            buffer = []
    if buffer:
        yield np.concatenate(buffer, dtype=np.float64)
