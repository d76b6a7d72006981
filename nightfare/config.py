"""Run configuration."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date, datetime, time, timedelta

# Feature weights for the price index. They intentionally sum to 1.5 rather than 1.
INDEX_WEIGHTS = {
    "cf_adr_by_room": 0.2,
    "adr_previous_year": 0.2,
    "cf_occ": 0.3,
    "revpar": 0.15,
    "new_cluster": 0.2,
    "cf_occ_previous_year": 0.2,
    "cf_occ_previous_week": 0.05,
    "no_rooms": 0.05,
    "no_rooms_previous_year": 0.02,
    "days_prior": 0.1,
    "daily_cagr": 0.03,
}


@dataclass(frozen=True)
class RunConfig:
    """All parameters that, together with the input data, determine a job's result.

    Jobs never read the system clock, so every run is reproducible.

    Attributes:
        today: The business date. Also determines the year to price.
        start_time: Combined with ``today`` to identify the run and timestamp its records.
        pace_lag_days: The lookback, in days, for occupancy as of the previous week.
        tier_count: The number of demand tiers per hotel.
        weights: The weight of each feature in the price index.
        unscaled_features: Features used in the index without being scaled to [0, 1].
        daily_holiday_power: Flag every event day, instead of only the last one of the year.
        overlay_by_position: Join stored prices to serving rows by row number instead of date.
        store_prices: Store the price in the history, instead of only its index.
        insert_missing_dates: Also insert new dates for hotels already in the serving table.
    """

    today: date = date(2024, 7, 1)
    start_time: time = time(6)
    pace_lag_days: int = 8
    tier_count: int = 3
    weights: Mapping[str, float] = field(default_factory=INDEX_WEIGHTS.copy)
    unscaled_features: tuple[str, ...] = ("new_cluster", "daily_cagr")
    daily_holiday_power: bool = False
    overlay_by_position: bool = False
    store_prices: bool = False
    insert_missing_dates: bool = False

    def __post_init__(self) -> None:
        if self.pace_lag_days < 0:
            raise ValueError("pace_lag_days must not be negative")
        if self.tier_count < 1:
            raise ValueError("tier_count must be at least 1")
        if not self.weights:
            raise ValueError("weights must name at least one feature")

    @property
    def scaled_features(self) -> list[str]:
        return [
            feature for feature in self.weights if feature not in self.unscaled_features
        ]

    @property
    def run_time(self) -> datetime:
        return datetime.combine(self.today, self.start_time)

    @property
    def run_label(self) -> str:
        """The commit label for this run's writes."""
        return f"run {self.run_time.isoformat()}"

    @property
    def year(self) -> int:
        return self.today.year

    @property
    def year_start(self) -> date:
        return date(self.year, 1, 1)

    @property
    def year_end(self) -> date:
        return date(self.year, 12, 31)

    @property
    def yesterday(self) -> date:
        """The most recent completed stay date."""
        return self.today - timedelta(days=1)

    @property
    def last_month_end(self) -> date:
        return self.today.replace(day=1) - timedelta(days=1)

    @property
    def last_month_start(self) -> date:
        return self.last_month_end.replace(day=1)


DEFAULT_RUN = RunConfig()
