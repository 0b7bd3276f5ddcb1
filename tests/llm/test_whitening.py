"""Whitening against a plain eigendecomposition of the covariance. The vectors are made up."""

from __future__ import annotations

import numpy as np
import pytest

from leasebook.llm import whitening


def vectors_of(kind: str) -> np.ndarray:
    rng = np.random.default_rng(3)
    wide = np.floor(rng.normal(0, 9, (700, 12)) * np.arange(1, 13)).astype(np.int64) + 1_000_000
    return {"usual": wide, "flat": wide * np.tile([1, 1, 0, 1], 3), "one": wide[:1],
            "equal variances": np.eye(12, dtype=np.int64) * 5, "few": wide[:5]}[kind]


@pytest.mark.parametrize("kind", ["usual", "flat", "one", "equal variances", "few"])
def test_components(spark, monkeypatch, kind):
    monkeypatch.setattr(whitening, "ROWS", 50)  # several spectra to combine, in two steps
    monkeypatch.setattr(whitening, "TOGETHER", 4)
    fit_list = vectors_of(kind)
    rows = [(i, v.tolist(), "x") for i, v in enumerate([*fit_list, *fit_list[:9]])]  # repeated rows count once
    df = spark.createDataFrame(rows, "id long, vector array<long>, whitened string")
    fit = whitening.fitted_whitening(df, 6)
    n, away = len(fit_list), fit_list - fit_list.mean(0)
    covariance = away.T @ away / n
    exact = np.linalg.eigvalsh(covariance)[::-1]
    assert fit.n == n and np.allclose(fit.variances, exact, atol=1e-9 * max(exact[0], 1))
    assert np.allclose(covariance @ fit.components, fit.components * fit.variances[:6], atol=1e-8 * max(exact[0], 1))
    assert np.allclose(fit.components.T @ fit.components, np.eye(6), atol=1e-12)
    assert whitening.identity_error(df, fit) < 1e-9
    found = {r.id: r for r in whitening.with_whitening(df, fit).collect()}
    for i, vector, _ in rows:
        assert found[i].deviation == sum((n * x - int(s)) ** 2 for x, s in zip(vector, fit_list.sum(0)))
        for k, value in enumerate(found[i].whitened):
            own = (np.array(vector) - fit_list.mean(0)) @ fit.components[:, k]
            assert value is None if exact[k] <= 1e-9 * max(exact.sum(), 1) else np.isclose(value, own / np.sqrt(exact[k]), atol=1e-7)


def test_unusable_vectors(spark, tmp_path):
    rows = [(1, [1, 2]), (2, None), (3, [1, None]), (4, []), (5, [2**40, 1]), (6, [1, 2, 3]), (7, [1, 2])]
    df = spark.createDataFrame(rows, "id long, vector array<long>")
    assert sorted(r.id for r in whitening.usable_vectors(df).collect()) == [1, 7]
    df.where("id > 99").write.parquet(str(tmp_path / "empty"))
    empty = spark.read.parquet(str(tmp_path / "empty"))
    assert whitening.fitted_whitening(whitening.usable_vectors(empty)) is None
