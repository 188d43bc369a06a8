"""Test bidiagonalisation and whitening against NumPy's dense decompositions. All vectors are synthetic."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, nullif

from lotwise.llm import queries, whitening
from lotwise.llm.lanczos import Bidiagonalisation, leading_singular_pairs
from lotwise.llm.whitening import fit_whitening, load_whitening, save_whitening, whiten
from tests.support.compare import collect_rows

RNG = np.random.default_rng(1)
FLAT = RNG.standard_normal((3000, 40))
MATRICES = {
    "flat spectrum": FLAT,
    "steep spectrum": FLAT * 0.1 ** np.arange(40),
    "dependent columns": np.hstack([FLAT, FLAT[:, :5] + FLAT[:, 5:10]]),
    "fewer rows than columns": FLAT[:9],
    "rank two": FLAT[:, :2] @ FLAT[:2],
    "all values tied": np.vstack([np.eye(12), -np.eye(12)]),
    "leading values tied": np.diag([90.0, 90, 90, 50, 40, 30, *np.linspace(1, 2, 60)]),
    "one column": FLAT[:, :1],
    "zero": np.zeros((5, 3)),
}


def products_of(x: np.ndarray, calls: list | None = None):
    def compute_products(coefficients: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        left = coefficients @ x.T
        if calls is not None:
            calls.append(coefficients)
        return np.square(left).sum(axis=-1), left @ x

    return compute_products


def embeddings(vectors: list) -> pa.Table:
    ids = pa.array(range(len(vectors)), pa.int64())
    return pa.table(
        {"vec_id": ids, "embedding": pa.array(vectors, pa.list_(pa.float32()))}
    )


@pytest.mark.parametrize("name", MATRICES)
def test_singular_pairs_match_dense_svd(name):
    x = MATRICES[name]
    values, vectors = leading_singular_pairs(
        products_of(x), x.shape[1], np.square(x).sum(), 4
    )
    assert values == pytest.approx(
        np.linalg.svd(x, compute_uv=False)[: min(4, np.linalg.matrix_rank(x))], rel=1e-9
    )
    assert vectors @ vectors.T == pytest.approx(np.eye(len(values)), abs=1e-13)
    assert vectors @ x.T @ x == pytest.approx(
        values[:, None] ** 2 * vectors, abs=1e-12 * np.square(x).sum()
    )


def test_bases_stay_orthonormal_and_bidiagonalise_matrix():
    solver = Bidiagonalisation(np.ones(40), wanted=4)
    while not solver.is_settled:
        solver.advance(*products_of(FLAT)(solver.next_combination))
    left = solver.combinations @ FLAT.T
    steps = len(solver.right)
    assert left @ left.T == pytest.approx(np.eye(steps), abs=1e-13)
    assert solver.right @ solver.right.T == pytest.approx(np.eye(steps), abs=1e-13)
    assert left @ FLAT @ solver.right.T == pytest.approx(solver.bidiagonal(), abs=1e-11)


def test_converges_quickly_on_high_dimensional_vectors_with_decaying_spectrum():
    x = RNG.standard_normal((1500, 768)) / np.sqrt(np.arange(1, 769))
    calls = []
    leading_singular_pairs(products_of(x, calls), 768, np.square(x).sum(), 4)
    assert len(calls) < 40


def test_query_matches_eigendecomposition_of_distinct_vectors(
    spark, small_folder, tmp_path
):
    vectors = pq.read_table(f"{small_folder}/embeddings.parquet")[
        "embedding"
    ].to_pylist()
    vectors += [vectors[0]] * 300
    invalid_vectors = [
        None,
        *([entry, *vectors[0][1:]] for entry in (None, np.nan, np.inf, -np.inf)),
    ]
    pq.write_table(
        embeddings(vectors + invalid_vectors), tmp_path / "embeddings.parquet"
    )
    result = np.array(
        sorted(collect_rows(queries.whitened_embeddings(spark, str(tmp_path)))), object
    )
    ids, components, n, deviation, whitened, explained, error = result.T.reshape(
        7, len(vectors), 4
    )

    x = np.floor(256 * np.array(vectors)).astype(np.int64)
    x_unique = np.unique(x, axis=0)
    eigenvalues, eigenvectors = np.linalg.eigh(np.cov(x_unique.T, bias=True))
    expected = (
        (x - x_unique.mean(axis=0))
        @ eigenvectors[:, :-5:-1]
        / np.sqrt(eigenvalues[:-5:-1])
    )
    assert (
        (ids.T == range(len(x))).all()
        and (components == [1, 2, 3, 4]).all()
        and (n == len(x_unique)).all()
    )
    assert (
        deviation.T == np.square(len(x_unique) * x - x_unique.sum(axis=0)).sum(axis=1)
    ).all()
    assert (whitened * np.sign(whitened[0] * expected[0])).astype(
        float
    ) == pytest.approx(expected, abs=1e-9)
    assert explained[0].tolist() == pytest.approx(
        eigenvalues[:-5:-1] / eigenvalues.sum(), rel=1e-12
    )
    assert len(set(error.ravel())) == 1 and error[0, 0] < 1e-12


def test_whitens_edge_case_rows_and_preserves_columns_with_small_blocks(
    spark, monkeypatch
):
    monkeypatch.setattr(whitening, "_ENTRIES_PER_TASK", 4)
    vectors = [[4, 0, 0], [4], [-4, 0, 0], [0, 1], [0, -1, 0], [], None, [1, None, 1]]
    df = spark.createDataFrame(embeddings(vectors)).withColumn(
        "vec_id", nullif("vec_id", lit(1))
    )
    df = df.withColumns(dict.fromkeys(("row", "vector", "block", "whitened"), lit("x")))
    model = fit_whitening(df, components=3)
    assert model.count == 5 and model.explained == pytest.approx([16 / 17, 1 / 17])
    whitened_df = whiten(df, model)
    assert whitened_df.columns == df.columns and set(
        collect_rows(whitened_df, "row", "vector", "block")
    ) == {("x",) * 3}
    signs = {0: [1, 0], None: [1, 0], 2: [-1, 0], 3: [0, 1], 4: [0, -1], 5: [0, 0]}
    expected = {
        vec_id: pytest.approx(np.sqrt(2.5) * np.array(sign), abs=1e-12)
        for vec_id, sign in signs.items()
    }
    assert dict(collect_rows(whitened_df, "vec_id", "whitened")) == expected
    assert dict(
        collect_rows(df.select("vec_id", model.whitened(col("embedding"))))
    ) == expected | {6: None, 7: None}


@pytest.mark.parametrize("vectors", [[], [None], [[]], [[0.5, 1]] * 3])
def test_returns_no_components_for_fewer_than_two_distinct_vectors(
    spark, tmp_path, vectors
):
    pq.write_table(embeddings(vectors), tmp_path / "embeddings.parquet")
    assert collect_rows(queries.whitened_embeddings(spark, str(tmp_path))) == []


def test_deviation_is_null_on_long_overflow(spark, tmp_path):
    pq.write_table(embeddings([[1e12], [-1e12]]), tmp_path / "embeddings.parquet")
    result = collect_rows(
        queries.whitened_embeddings(spark, str(tmp_path)),
        "deviation",
        "round(whitened, 9)",
    )
    assert set(result) == {(None, 1.0), (None, -1.0)}


@pytest.mark.parametrize("fitted_on", [200, 1, 0])
def test_saved_model_gives_identical_output_and_cannot_be_overwritten(
    spark, tmp_path, fitted_on
):
    train_df, test_df = (
        spark.createDataFrame(embeddings(x[:, :5].tolist()))
        for x in (FLAT[:fitted_on], FLAT[-9:])
    )
    model = fit_whitening(train_df, components=3)
    path = str(tmp_path / "whitening.json")
    save_whitening(spark, model, path)
    assert collect_rows(whiten(test_df, load_whitening(spark, path))) == collect_rows(
        whiten(test_df, model)
    )
    with pytest.raises(FileExistsError):
        save_whitening(spark, model, path)
