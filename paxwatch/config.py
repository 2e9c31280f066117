"""User-configurable settings: alert thresholds and data source metadata."""

from dataclasses import dataclass

from paxwatch.errors import InputError


@dataclass(frozen=True)
class AlertRules:
    """Rules that determine when a route month triggers a watch alert.

    Attributes:
        min_volume: Minimum passenger count for a route to trigger an alert.
        yoy_limit: Alert threshold for the absolute year-over-year change, in percent.
        gap_limit: Alert threshold for the absolute deviation from the rolling mean, in percent.
        first_year: Earliest year the monitor reads, including for comparison baselines.
        periods: Lag, in periods, for the year-over-year comparison.
        rolling_size: Window size of the rolling mean, including the current month.
    """

    min_volume: float = 20_000
    yoy_limit: float = 25
    gap_limit: float = 20
    first_year: int = 2019
    periods: int = 12
    rolling_size: int = 3

    def __post_init__(self) -> None:
        if self.periods < 1 or self.rolling_size < 1:
            raise InputError("periods and rolling_size must be at least 1")

    @property
    def lookback(self) -> int:
        """Number of preceding rows in a series that can affect the current row."""
        return max(self.periods, self.rolling_size - 1)


@dataclass(frozen=True)
class SourceInfo:
    """Data source metadata shown in the executive summary."""

    label: str = "Trafic mensuel par liaison"
    updated_at: str = "2025-12-09"
    url: str = "https://donnees.example/trafic.zip"


DEFAULT_RULES = AlertRules()
DEFAULT_SOURCE = SourceInfo()
