"""Series fitted together give what each gives alone."""

import numpy as np
import pytest

from panelcast.models import series_models
from panelcast.models.series_models import sarima_fit_forecast, sarima_forecasts


def made_up_series(count: int) -> list[np.ndarray]:
    rng = np.random.default_rng(3)
    return [1000 + 200 * np.sin(np.arange(n) / 52 * 2 * np.pi) + rng.normal(0, 30, n) for n in 61 + 13 * np.arange(count)]


def test_sarima_steps_through_all_series_together(monkeypatch):
    series = made_up_series(6)
    alone = np.array([sarima_fit_forecast(y, 8) for y in series])
    passes, residuals = [], series_models._sarima_residuals
    monkeypatch.setattr(series_models, "_sarima_residuals", lambda z, *rest: passes.append(z.shape[1]) or residuals(z, *rest))
    assert sarima_forecasts(series, 8) == pytest.approx(alone, rel=1e-4)
    assert max(passes) == len(series) and len(passes) < 500


def test_decomposition_takes_the_columns_of_shared_dates():
    dates = np.datetime64("2020-01-03") + 7 * np.arange(120)
    holidays = {"b": np.array(["2021-11-26", "2020-11-27"], "datetime64[D]"), "a": np.array(["2020-12-24", "2021-12-24"], "datetime64[D]")}
    columns = series_models.decomposition_design(dates[:-8], dates[-8:], holidays)
    inside = [[any(d - 6 <= h <= d for h in holidays[name]) for d in dates] for name in "ab"]
    assert np.array_equal(columns[2][:, -2:].T, inside)
    for y in made_up_series(5)[-1:]:
        alone = series_models.decomposition_fit_forecast(dates[:-8], y[:112], dates[-8:], holidays)
        shared = series_models.decomposition_fit_forecast(dates[:-8], y[:112], dates[-8:], {}, design=lambda *_: columns)
        assert np.array_equal(alone, shared)
