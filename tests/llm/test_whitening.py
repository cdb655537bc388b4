"""Tests for rank-one updates and whitening against NumPy's eigendecomposition."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from cardsift.llm import queries, whitening
from cardsift.llm.spectrum import Spectrum, rank_one_update
from tests.building import values
from tests.llm.building import with_conflicting_columns

OUTPUT_SCHEMA = (
    "struct<vec_id:bigint,component:int,n:bigint,deviation:bigint,whitened:double,"
    "explained:double,identity_error:double>"
)


def assert_valid_eigendecomposition(matrix, eigenvalues, eigenvectors):
    scale = max(np.abs(matrix).max(), 1e-300)
    assert (
        np.abs(eigenvectors.T @ eigenvectors - np.eye(len(eigenvectors))).max() < 1e-12
    )
    assert (
        np.abs((eigenvectors * eigenvalues) @ eigenvectors.T - matrix).max()
        < 1e-12 * scale
    )
    assert (np.diff(eigenvalues) >= 0).all() and eigenvalues[0] >= 0


def make_embedding_table(ids, vectors):
    embedding = pa.array(vectors, pa.list_(pa.float64()))
    return pa.table({"vec_id": pa.array(ids, pa.int64()), "embedding": embedding})


def query(spark, folder, vectors):
    table = make_embedding_table(range(len(vectors)), vectors)
    for name in ("whitened", "deviation", "n", "count"):
        table = table.append_column(
            name, pa.array(["extra"] * len(vectors), pa.string())
        )
    pq.write_table(table, folder / "embeddings.parquet")
    return queries.whitened_embeddings(spark, str(folder))


@settings(max_examples=300, deadline=None)
@given(
    arrays(
        np.float64,
        st.tuples(st.integers(1, 12), st.integers(1, 7)),
        elements=st.sampled_from([0, 1, -1, 2, 1 + 1e-15, 1 + 1e-8, 1e-9, -1e-14, 1e7]),
    )
)
def test_rank_one_update_is_stable_with_ties_zeros_and_wide_ranges(factors):
    eigenpairs = Spectrum.empty(factors.shape[1])[2:]
    for factor in factors:
        eigenpairs = rank_one_update(*eigenpairs, factor)
    assert_valid_eigendecomposition(factors.T @ factors, *eigenpairs)


def test_merged_spectrum_matches_full_scatter_matrix():
    rng = np.random.default_rng(0)
    blocks = [
        rng.normal(size, 0.7 ** np.arange(40), (size, 40))
        for size in (1, 3, 200, 41, 2)
    ]
    partitions = blocks[:3], blocks[3:]
    left, right = map(Spectrum.of, partitions)
    merged = left.merged(right)
    rows = np.concatenate(blocks)
    assert merged.count == len(rows) and merged.mean == pytest.approx(rows.mean(axis=0))
    assert_valid_eigendecomposition(
        np.cov(rows.T, bias=True) * len(rows), merged.values, merged.vectors
    )


def test_whitening_is_accurate_with_large_mean_across_partitions(spark):
    rng = np.random.default_rng(1)
    samples = np.round(rng.normal(size=(600, 30)) @ rng.normal(size=(30, 30)) * 8) / 8
    vectors_df = spark.createDataFrame(
        make_embedding_table(range(600), list(samples + 1e13))
    ).repartition(11)
    model = whitening.fit_whitening(vectors_df, 5)
    variances, basis = np.linalg.eigh(np.cov(samples.T, bias=True))
    assert model.variances == pytest.approx(variances[:-6:-1], rel=1e-7)
    assert model.explained == pytest.approx(
        variances[:-6:-1] / variances.sum(), rel=1e-7
    )
    assert np.abs(model.basis.T @ basis[:, :-6:-1]) == pytest.approx(
        np.eye(5), abs=1e-6
    )
    whitened = np.array(values(whitening.whiten(vectors_df, model), "whitened"))
    assert np.abs(whitened.mean(axis=0)).max() < 1e-12
    assert np.cov(whitened.T, bias=True) == pytest.approx(np.eye(5), abs=1e-12)
    assert whitening.identity_error(vectors_df.coalesce(2), model) < 1e-12
    assert (
        whitening.identity_error(vectors_df.where("vec_id < 50").coalesce(2), model)
        > 0.05
    )


def test_drops_invalid_vectors_and_keeps_null_and_duplicate_ids(spark):
    vectors = [
        [1, 2],
        [1, 2],
        [3, -0.001],
        None,
        [],
        [None, 1],
        [math.nan, 1],
        [-math.inf, 1],
        [1],
    ]
    input_df = with_conflicting_columns(
        spark.createDataFrame(make_embedding_table([7, 7, None, *range(6)], vectors))
    )
    valid_df = whitening.prepare_valid_vectors(input_df, steps_per_unit=10)
    assert values(valid_df, *valid_df.columns) == [
        (None, [30, -1]),
        (7, [10, 20]),
        (7, [10, 20]),
    ]


@pytest.mark.parametrize("fitted", [[[0, 1, 2], [4, 1, 0], [2, 7, 1]], [[1, 2, 3]], []])
def test_loaded_model_whitens_new_vectors_and_returns_null_for_invalid_vectors(
    spark, tmp_path, fitted
):
    train_df = whitening.prepare_valid_vectors(
        spark.createDataFrame(make_embedding_table(range(len(fitted)), fitted))
    )
    saved_model = whitening.fit_whitening(train_df, 2)
    path = str(tmp_path / "model [1]")
    saved_model.save(spark, path)
    loaded_model = whitening.WhiteningModel.load(spark, path)
    assert all(map(np.array_equal, loaded_model, saved_model))

    new_vectors = [
        None,
        [5, 5, 5],
        [],
        [1, None, 1],
        [1, 2],
        [math.inf, 0, 0],
        [1, 2, 3, 4],
        [0, 1, 2],
    ]
    new_df = with_conflicting_columns(
        spark.createDataFrame(
            make_embedding_table(range(len(new_vectors)), new_vectors)
        )
    )
    whitened = dict(whitening.whiten(new_df, loaded_model).collect())
    for vec_id in (1, 7) if fitted else ():
        assert whitened.pop(vec_id) == pytest.approx(
            saved_model.apply(np.array(new_vectors[vec_id])).tolist()
        )
    assert len(whitened) >= 6 and set(whitened.values()) == {None}


@pytest.mark.parametrize("vectors", [[], [None], [[0.1, 0.2]] * 3])
def test_zero_variance_returns_no_components(spark, tmp_path, vectors):
    result_df = query(spark, tmp_path, vectors)
    assert result_df.schema.simpleString() == OUTPUT_SCHEMA and result_df.isEmpty()


def test_duplicates_count_once_and_deviation_is_null_on_overflow(spark, tmp_path):
    result_df = query(spark, tmp_path, [[0, 5], [0.001, 5], [2**22, 5], [-(2**22), 5]])
    assert values(result_df, "vec_id", "component", "n", "deviation", "explained") == [
        (0, 1, 3, 0, 1),
        (1, 1, 3, 0, 1),
        (2, 1, 3, None, 1),
        (3, 1, 3, None, 1),
    ]
    assert values(result_df, "whitened") == pytest.approx(
        [-math.sqrt(1.5), 0, 0, math.sqrt(1.5)]
    )


def test_matches_numpy_on_sample_data(spark, sample_folder):
    sample = pq.read_table(f"{sample_folder}/embeddings.parquet").sort_by("vec_id")
    quantized = np.floor(256 * np.array(sample["embedding"].to_pylist())).astype(
        np.int64
    )
    unique_vectors = np.unique(quantized, axis=0)
    variances, basis = np.linalg.eigh(np.cov(unique_vectors.T, bias=True))
    expected = ((quantized - unique_vectors.mean(axis=0)) @ basis / np.sqrt(variances))[
        :, :-5:-1
    ]

    result_df = queries.whitened_embeddings(spark, sample_folder)
    table = result_df.orderBy("vec_id", "component").toArrow()
    actual = {
        name: table[name].to_numpy().reshape(-1, 4) for name in table.column_names
    }
    signs = np.sign((actual["whitened"] * expected).sum(axis=0))
    assert actual["whitened"] * signs == pytest.approx(expected, abs=1e-10)
    assert actual["explained"][0] == pytest.approx(
        variances[:-5:-1] / variances.sum(), rel=1e-12
    )
    deviations = (
        (len(unique_vectors) * quantized - unique_vectors.sum(axis=0)) ** 2
    ).sum(axis=1)
    assert (actual["deviation"] == deviations[:, None]).all() and (
        actual["n"] == len(unique_vectors)
    ).all()
    assert (actual["component"] == [1, 2, 3, 4]).all() and actual[
        "identity_error"
    ].max() < 1e-12
