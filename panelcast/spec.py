"""Column roles and retail defaults shared by every operator."""

from __future__ import annotations

from dataclasses import dataclass, field


# Default lag orders (in weeks or rows) and rolling window lengths of the
# retail feature set.
DEFAULT_LAGS = (1, 2, 3, 4, 8, 13, 26, 52)
DEFAULT_WINDOWS = (4, 8, 13, 26)

# ISO weeks that make up each retail holiday window.
HOLIDAY_WINDOW_WEEKS = {
    "is_super_bowl_window": (5, 6, 7),
    "is_labor_day_window": (35, 36, 37),
    "is_thanksgiving_window": (46, 47, 48),
    "is_christmas_window": (50, 51, 52),
    "is_black_friday_week": (47, 48),
}

# Store format codes and their ordinal; anything else maps to -1.
STORE_TYPE_ORDINAL = {"A": 0, "B": 1, "C": 2}

# Covariates delivered per store and week.
MARKDOWN_COLUMNS = ("MarkDown1", "MarkDown2", "MarkDown3", "MarkDown4", "MarkDown5")
COVARIATE_COLUMNS = ("Temperature", "Fuel_Price") + MARKDOWN_COLUMNS + ("CPI", "Unemployment")
# Columns filled by the store median, then the overall median.
STORE_MEDIAN_COLUMNS = ("Temperature", "Fuel_Price", "CPI", "Unemployment", "Size")


@dataclass(frozen=True)
class PanelSpec:
    """Names the columns of a weekly panel and its scoring conventions."""

    keys: tuple[str, ...] = ("Store", "Dept")
    time: str = "Date"
    target: str = "Weekly_Sales"
    holiday: str = "IsHoliday"
    holiday_weight: float = 5.0
    step_days: int = 7
    season_weeks: int = 52
    lags: tuple[int, ...] = DEFAULT_LAGS
    windows: tuple[int, ...] = DEFAULT_WINDOWS
    store: str = "Store"
    dept: str = "Dept"
    extra: dict = field(default_factory=dict)

    @property
    def series_time(self) -> tuple[str, ...]:
        return (*self.keys, self.time)

    @property
    def groups(self) -> tuple[str, ...]:
        """Keys other than store and department, such as a fold: panels that share no statistics."""
        return tuple(k for k in self.keys if k not in (self.store, self.dept))


DEFAULT_SPEC = PanelSpec()
