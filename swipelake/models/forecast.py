"""Forecast daily revenue per category from trend and weekly seasonality.

Spark aggregates the transactions to one row per category and day. The model is then fitted on the
driver, using about two thousand rows per year regardless of the input volume.
"""

from collections.abc import Mapping, Sequence
from datetime import date, timedelta
from itertools import product

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swipelake.domain import APPROVED, CATEGORIES, PENDING
from swipelake.functions.conditions import has_status
from swipelake.functions.money import coalesce_zero, total
from swipelake.functions.periods import txn_date
from swipelake.session import checkpoint
from swipelake.sources.literals import create_literal_df

Cell = tuple[str, date]

# Half-life of the exponential decay applied to observation weights.
_HALF_LIFE_DAYS = 180
_IRLS_ITERATIONS = 50


def forecast_revenue(
    txns: DataFrame, train_start: date, forecast_start: date, horizon_days: int
) -> DataFrame:
    """Return forecast and actual revenue per category for ``horizon_days`` from ``forecast_start``.

    Training uses only the days from ``train_start`` (inclusive) to ``forecast_start`` (exclusive).
    """
    train_grid = _build_category_date_grid(
        train_start, (forecast_start - train_start).days
    )
    forecast_grid = _build_category_date_grid(forecast_start, horizon_days)
    in_range = txn_date().between(
        train_start, forecast_start + timedelta(horizon_days - 1)
    )
    daily_revenue = checkpoint(
        txns.filter(
            has_status(APPROVED, PENDING)
            & F.col("merch_cat").isin(*CATEGORIES)
            & in_range
        )
        .groupBy("merch_cat", txn_date())
        .agg(coalesce_zero(total()).alias("revenue"))
    )
    train_rows = daily_revenue.filter(F.col("txn_date") < forecast_start).collect()
    history = {(row.merch_cat, row.txn_date): float(row.revenue) for row in train_rows}
    forecasts = create_literal_df(
        txns.sparkSession,
        (
            {
                "merch_cat": category,
                "txn_date": day.isoformat(),
                "forecast_revenue": value,
            }
            for (category, day), value in zip(
                forecast_grid, _fit_and_forecast(history, train_grid, forecast_grid)
            )
        ),
        "merch_cat string, txn_date date, forecast_revenue double",
    )
    actual = coalesce_zero(F.col("revenue")).alias("actual_revenue")
    return forecasts.join(daily_revenue, ["merch_cat", "txn_date"], "left").select(
        "merch_cat", "txn_date", actual, "forecast_revenue"
    )


def _build_category_date_grid(start: date, days: int) -> list[Cell]:
    return list(
        product(CATEGORIES, (start + timedelta(offset) for offset in range(days)))
    )


def _fit_and_forecast(
    history: Mapping[Cell, float],
    train_grid: Sequence[Cell],
    forecast_grid: Sequence[Cell],
) -> list[float]:
    """Forecast with a median regression of log revenue on category, weekday and time.

    The median minimises absolute error and is robust to holiday spikes and outliers.
    The model is fitted by iteratively reweighted least squares (IRLS).
    """
    origin = forecast_grid[0][1]
    design = _build_design_matrix(train_grid, origin)
    observed = np.log1p([max(history.get(cell, 0.0), 0.0) for cell in train_grid])
    recency = np.array(
        [0.5 ** ((origin - day).days / _HALF_LIFE_DAYS) for _, day in train_grid]
    )
    abs_residuals = np.ones(len(train_grid))
    for _ in range(_IRLS_ITERATIONS):
        sqrt_weights = np.sqrt(recency / abs_residuals)
        coefs = np.linalg.lstsq(
            design * sqrt_weights[:, None], observed * sqrt_weights, rcond=None
        )[0]
        abs_residuals = np.maximum(np.abs(observed - design @ coefs), 1e-3)
    # Cap forecasts at about e times the historical maximum to limit extrapolation of steep trends.
    return np.expm1(
        np.clip(
            _build_design_matrix(forecast_grid, origin) @ coefs, 0, observed.max() + 1
        )
    ).tolist()


def _build_design_matrix(grid: Sequence[Cell], origin: date) -> np.ndarray:
    categories = np.eye(len(CATEGORIES))[
        [CATEGORIES.index(category) for category, _ in grid]
    ]
    weekdays = np.eye(7)[[day.weekday() for _, day in grid]]
    years = [(day - origin).days / 365 for _, day in grid]
    return np.column_stack([categories, weekdays[:, 1:], years])
