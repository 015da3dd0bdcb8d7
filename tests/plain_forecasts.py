"""The feature matrix and recursive forecasts in pandas, row by row, to check the Spark versions."""

import duckdb
import numpy as np
import pandas as pd

KEYS = ["Store", "Dept"]
MARKDOWNS = [f"MarkDown{i}" for i in range(1, 6)]
HOLIDAY_WEEKS = {"is_super_bowl_window": (5, 6, 7), "is_labor_day_window": (35, 36, 37), "is_thanksgiving_window": (46, 47, 48),
                 "is_christmas_window": (50, 51, 52), "is_black_friday_week": (47, 48)}
LAGS, WINDOWS = (1, 2, 3, 4, 8, 13, 26, 52), (4, 8, 13, 26)


def load(folder):
    """Resolved history, covariates, stores and requests."""
    con = duckdb.connect()
    history = con.execute(f"""SELECT Store, Dept, Date, Weekly_Sales, IsHoliday FROM '{folder}/weekly_sales.parquet'
        QUALIFY row_number() OVER (PARTITION BY Store, Dept, Date ORDER BY loaded_at DESC) = 1""").df().dropna(subset="Weekly_Sales")
    covariates = con.execute(f"SELECT * EXCLUDE (IsHoliday) FROM '{folder}/store_features.parquet'").df().drop_duplicates(["Store", "Date"])
    stores, requests = (con.execute(f"SELECT * FROM '{folder}/{name}.parquet'").df() for name in ("stores", "forecast_requests"))
    for table in (history, covariates, requests):
        table["Date"] = pd.to_datetime(table["Date"])
    return history.sort_values([*KEYS, "Date"]), covariates, stores, requests


def base(panel, covariates, stores):
    rows = panel.merge(covariates, on=["Store", "Date"], how="left").merge(stores, on="Store", how="left")
    rows["IsHoliday"] = rows["IsHoliday"].astype(int)
    for name in MARKDOWNS:
        rows[f"{name}_missing"] = rows[name].isna().astype(int)
        rows[name] = rows[name].fillna(0)
    for name in ("Temperature", "Fuel_Price", "CPI", "Unemployment", "Size"):
        values = rows[name].astype(float)
        values = values.fillna(values.groupby(rows["Store"]).transform("median"))
        rows[name] = values.fillna(rows[name].astype(float).median())
    rows["TypeOrdinal"] = rows.pop("Type").str.strip().str.upper().map({"A": 0, "B": 1, "C": 2}).fillna(-1)
    date, week = rows["Date"].dt, rows["Date"].dt.isocalendar().week.astype(int)
    rows["week"] = week
    for part in ("year", "month", "day", "quarter", "dayofyear", "is_month_start", "is_month_end", "is_year_end"):
        rows[part] = getattr(date, part).astype(int)
    for name, place, period in (("week", week, 52), ("month", date.month, 12)):
        rows[f"{name}_sin"], rows[f"{name}_cos"] = np.sin(2 * np.pi * place / period), np.cos(2 * np.pi * place / period)
    for name, weeks in HOLIDAY_WEEKS.items():
        rows[name] = week.isin(weeks).astype(int)
    return rows


def with_statistics(rows, history):
    for name, keys in (("store_dept", KEYS), ("store", ["Store"]), ("dept", ["Dept"])):
        found = history.groupby(keys)["Weekly_Sales"].agg(["mean", "median"]).add_prefix(f"{name}_")
        rows = rows.merge(found, left_on=keys, right_index=True, how="left")
    return rows.assign(global_mean=history["Weekly_Sales"].mean(), global_median=history["Weekly_Sales"].median())


def training_matrix(history, covariates, stores):
    rows = base(history, covariates, stores).sort_values([*KEYS, "Date"])
    sales = rows.groupby(KEYS)["Weekly_Sales"]
    for k in LAGS:
        rows[f"lag_{k}"] = sales.shift(k)
    for n in WINDOWS:
        rows[f"rolling_mean_{n}"] = sales.transform(lambda x: x.shift(1).rolling(n, min_periods=1).mean())
        rows[f"rolling_std_{n}"] = sales.transform(lambda x: x.shift(1).rolling(n, min_periods=2).std())
    return with_statistics(rows, history)


def fill_values(matrix, features):
    return {c: matrix[c].median() if matrix[c].notna().any() else 0.0 for c in features}


def forecast(history, requests, covariates, stores, predict, fills):
    """``predict`` gets each date's rows with all features filled."""
    past = {key: dict(zip(rows["Date"], rows["Weekly_Sales"])) for key, rows in history.groupby(KEYS)}
    made = []
    for day, today in requests.groupby("Date"):
        rows = with_statistics(base(today, covariates, stores), history).reset_index(drop=True)
        series = [past.setdefault(key, {}) for key in zip(rows["Store"], rows["Dept"])]
        for k in LAGS:
            rows[f"lag_{k}"] = [s.get(day - pd.Timedelta(weeks=k), np.nan) for s in series]
        for n in WINDOWS:
            tails = [pd.Series(list(s.values())[-n:], dtype=float) for s in series]
            rows[f"rolling_mean_{n}"], rows[f"rolling_std_{n}"] = [t.mean() for t in tails], [t.std() for t in tails]
        rows = rows.assign(**{c: rows[c].astype(float).fillna(v) for c, v in fills.items()})
        rows["forecast"] = np.maximum(predict(rows), 0)
        for one, value in zip(series, rows["forecast"]):
            one[day] = value
        made.append(rows[[*KEYS, "Date", "forecast"]])
    return pd.concat(made)
