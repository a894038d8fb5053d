"""Tests that validate models against brute-force, full-matrix references or on held-out days."""

from datetime import date

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.support import at, connect_duckdb, make_df, collect_tuples, series
from tickframe.models.factors import return_factors
from tickframe.models.forecasts import big_move_probabilities, volatility_forecast
from tickframe.models.neighbors import calibration_size, nearest_neighbors
from tickframe.models.portfolio import max_sharpe_portfolio
from tickframe.models.vectors import Profiles
from tickframe.operators.bars import simple_returns
from tickframe.plans import inputs, models, sql

parametrize_datasets = pytest.mark.parametrize(
    "tables", ["large_sample_dir", "awkward_dir"]
)
CUTOFF = date(2025, 4, 1)


def return_matrix(data_dir: str, query_name: str = "returns") -> pd.DataFrame:
    """Build a day-by-symbol matrix of returns, limited to benchmark trading days and symbols the models use."""
    returns = connect_duckdb(data_dir).sql(sql.statement(f"parts/{query_name}")).df()
    wide = returns.pivot(index="ts", columns="symbol", values="r").dropna(
        subset=["SPY"]
    )
    return wide.loc[:, (wide.count() >= 30) & (wide.nunique() > 1)]


def normalize_returns(returns: pd.DataFrame) -> pd.DataFrame:
    centered = (returns - returns.mean()).fillna(0)
    return centered / np.linalg.norm(centered, axis=0)


def recall(neighbors: pd.DataFrame, returns: pd.DataFrame, k: int = 5) -> float:
    """Validate neighbor ranks, uniqueness and similarities, then return recall@k against an exact search."""
    profiles = normalize_returns(returns)
    similarity = (profiles.T @ profiles).mask(
        np.eye(profiles.shape[1], dtype=bool), -np.inf
    )
    n_neighbors = min(k, len(similarity) - 1)
    neighbors = neighbors.sort_values(["symbol", "rank"])
    assert neighbors["rank"].tolist() == list(range(1, n_neighbors + 1)) * len(
        similarity
    )
    assert not neighbors.duplicated(["symbol", "neighbor"]).any()
    assert neighbors.groupby("symbol")["similarity"].is_monotonic_decreasing.all()
    expected = similarity.stack().loc[
        list(zip(neighbors["symbol"], neighbors["neighbor"]))
    ]
    np.testing.assert_allclose(neighbors["similarity"], expected, atol=1e-9)
    thresholds = similarity.apply(lambda column: column.nlargest(n_neighbors).iloc[-1])
    return (
        neighbors["similarity"] >= neighbors["symbol"].map(thresholds) - 1e-9
    ).mean()


def make_returns_df(spark, returns: pd.DataFrame):
    long_returns = (
        returns.rename_axis(index="day", columns="symbol")
        .stack()
        .rename("returns")
        .reset_index()
    )
    df = make_df(
        spark, "day int, symbol string, returns double", long_returns.to_dict("records")
    )
    return df.withColumn("ts", F.timestamp_seconds(F.col("day") * 86400))


@parametrize_datasets
def test_factors_match_leading_singular_vectors(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    returns = return_matrix(data_dir)
    left_vectors, singular_values, _ = np.linalg.svd(
        normalize_returns(returns).T, full_matrices=False
    )
    loadings = (left_vectors * singular_values)[:, :3]
    actual = (
        models.return_factors(spark, data_dir)
        .toPandas()
        .set_index("symbol")
        .sort_index()
    )
    assert actual["observations"].to_dict() == returns.count().to_dict()
    np.testing.assert_allclose(
        actual.filter(like="loading"),
        loadings * np.sign(loadings.sum(axis=0)),
        atol=1e-7,
    )
    np.testing.assert_allclose(
        actual["explained"], (loadings**2).sum(axis=1), atol=1e-7
    )


@parametrize_datasets
def test_portfolio_maximizes_sharpe_ratio(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    returns = return_matrix(data_dir, "fund_returns").fillna(0)
    mean, covariance = returns.mean().to_numpy(), returns.cov().to_numpy()
    covariance = (covariance + np.diag(np.diag(covariance))) / 2

    def sharpe(weights: np.ndarray) -> float:
        return np.sqrt(252) * mean @ weights / np.sqrt(weights @ covariance @ weights)

    optimal_weights = np.zeros(len(mean))
    for i in [*range(len(mean))] * 300:
        optimal_weights[i] = max(
            0,
            optimal_weights[i]
            + (mean[i] - covariance[i] @ optimal_weights) / covariance[i, i],
        )

    portfolio = (
        models.max_sharpe_portfolio(spark, data_dir).toPandas().sort_values("symbol")
    )
    weights = portfolio["weight"].to_numpy()
    np.testing.assert_allclose(portfolio["mean_return"], mean, atol=1e-12)
    assert weights.min() >= 0 and weights.sum() == pytest.approx(1, abs=1e-9)
    np.testing.assert_allclose(
        portfolio["portfolio_sharpe"], sharpe(weights), rtol=1e-9
    )
    assert sharpe(weights) >= 0.999 * sharpe(optimal_weights)


def test_reduced_basis_models_approximate_exact_models(spark, large_sample_dir):
    returns_df = inputs.daily_returns(spark, large_sample_dir)
    profiles = Profiles.of(returns_df)
    loadings = [
        return_factors(profiles, basis_size=size).toPandas().filter(like="loading")
        for size in (20, 1000)
    ]
    np.testing.assert_allclose(*((matrix**2).sum() for matrix in loadings), rtol=0.01)
    reduced, exact = (
        max_sharpe_portfolio(returns_df, basis_size=size).first().portfolio_sharpe
        for size in (20, 1000)
    )
    assert reduced == pytest.approx(exact, rel=1e-3)


@pytest.mark.parametrize("basis_size", [96, 512])
def test_weak_factors_converge_on_long_history(spark, basis_size):
    rng = np.random.default_rng(0)
    values = rng.normal(size=(700, 1300)) + 0.03 * rng.normal(
        size=(700, 3)
    ) @ rng.normal(size=(3, 1300))
    values /= np.linalg.norm(values, axis=1, keepdims=True)
    table = pa.table(
        {
            "symbol": list(map(str, range(700))),
            "observations": [1300] * 700,
            "profile": list(values),
        }
    )
    factors_df = return_factors(
        Profiles(spark.createDataFrame(table).coalesce(2), 700, 1300),
        basis_size=basis_size,
    )
    eigenvalues = (factors_df.toPandas().filter(like="loading") ** 2).sum()
    np.testing.assert_allclose(
        eigenvalues, np.linalg.svd(values, compute_uv=False)[:3] ** 2, rtol=1e-3
    )


def test_calibration_size_grows_with_target_recall():
    assert [
        calibration_size(target_recall) for target_recall in (0.5, 0.97, 0.999)
    ] == [16, 518, 15_984]


@parametrize_datasets
def test_approximate_neighbors_reach_90_percent_recall(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    assert (
        recall(
            models.correlated_neighbors_approx(spark, data_dir).toPandas(),
            return_matrix(data_dir),
        )
        >= 0.9
    )


@pytest.mark.parametrize("copies", [0, 250], ids=["pure noise", "a third are copies"])
def test_neighbor_recall_with_unsampled_symbols_and_skewed_cells(spark, copies):
    values = np.random.default_rng(0).normal(0, 0.01, (35, 750))
    values[:, :copies] = values[:, :1]
    returns = pd.DataFrame(
        values, columns=["SPY", *(f"S{n}" for n in range(749))]
    ).sort_index(axis=1)
    neighbors_df = nearest_neighbors(
        Profiles.of(make_returns_df(spark, returns)), shard_symbols=100
    )
    assert recall(neighbors_df.toPandas(), returns) >= 0.9


def test_three_symbols_have_two_neighbors_each(spark):
    returns = pd.DataFrame(
        np.random.default_rng(0).normal(0, 0.01, (30, 3)), columns=["A", "B", "SPY"]
    )
    assert (
        recall(
            nearest_neighbors(Profiles.of(make_returns_df(spark, returns))).toPandas(),
            returns,
        )
        == 1
    )


def test_portfolio_is_empty_when_all_returns_are_negative(spark):
    returns = pd.DataFrame(
        -np.random.default_rng(0).uniform(0, 0.01, (40, 2)), columns=["A", "SPY"]
    )
    assert max_sharpe_portfolio(make_returns_df(spark, returns)).isEmpty()


def test_models_return_no_rows_without_benchmark(spark):
    returns_df = simple_returns(make_df(spark, "daily_bars", series("A", range(1, 60))))
    profiles = Profiles.of(returns_df)
    for result_df in (
        max_sharpe_portfolio(returns_df),
        return_factors(profiles),
        nearest_neighbors(profiles),
    ):
        assert result_df.isEmpty()


@pytest.mark.parametrize(
    "cutoff",
    [date(2024, 1, 1), date(2024, 4, 1)],
    ids=["no training rows", "constant ones"],
)
def test_forecast_is_null_when_model_is_underdetermined(spark, cutoff):
    forecast_df = volatility_forecast(
        make_df(spark, "daily_bars", series("A", [5] * 120)), cutoff
    )
    assert set(collect_tuples(forecast_df, "vol_20", "predicted")) == {(0.0, None)}


def test_classifier_auc_and_calibration_on_held_out_days(spark, large_sample_dir):
    predictions = (
        models.big_move_classifier(spark, large_sample_dir).toPandas().dropna()
    )
    labels = predictions["label"].astype(bool)

    def roc_auc(scores: pd.Series) -> float:
        return (scores.rank()[labels].mean() - (labels.sum() + 1) / 2) / (~labels).sum()

    # The oracle baseline deliberately leaks labels: it uses each symbol's positive rate on the held-out days.
    oracle_auc = roc_auc(labels.groupby(predictions["symbol"]).transform("mean"))
    assert roc_auc(predictions["probability"]) > max(0.6, oracle_auc - 0.05)
    assert predictions["probability"].mean() == pytest.approx(labels.mean(), rel=0.25)


def test_classifier_labels_and_scores_all_bars_from_cutoff(spark, awkward_dir):
    expected = connect_duckdb(awkward_dir).sql(
        f"""SELECT symbol, ts, abs(lead(r) OVER (PARTITION BY symbol ORDER BY ts)) > 0.03 AS label
            FROM ({sql.statement("parts/returns")}) QUALIFY ts >= '{CUTOFF}'"""
    )
    predictions = models.big_move_classifier(spark, awkward_dir, CUTOFF).toArrow()
    assert collect_tuples(predictions, "symbol", "ts", "label") == collect_tuples(
        expected.to_arrow_table()
    )
    assert all(
        0 < probability < 1 for probability in predictions["probability"].to_pylist()
    )


def test_classifier_scores_have_no_lookahead_bias(spark, awkward_dir):
    bars_df = inputs.read_daily_bars(spark, awkward_dir)
    as_of_filter = F.col("ts") <= at("2025-04-10")
    full_history_scores_df = (
        big_move_probabilities(bars_df, CUTOFF).filter(as_of_filter).drop("label")
    )
    assert collect_tuples(full_history_scores_df) == collect_tuples(
        big_move_probabilities(bars_df.filter(as_of_filter), CUTOFF).drop("label")
    )
