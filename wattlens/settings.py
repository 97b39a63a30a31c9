"""Parameters shared by the operators: tariffs, limits and defaults."""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass


@dataclass(frozen=True)
class Tariff:
    """A two-band tariff with a flat alternative, rates in EUR/kWh.

    A reading is in the peak band when ``peak_start <= hour < peak_end``. The band
    does not wrap around midnight, so ``peak_start >= peak_end`` means no peak hour;
    ``peak_end`` may be 24.
    """

    peak_rate: float = 0.20
    offpeak_rate: float = 0.12
    flat_rate: float = 0.18
    peak_start: int = 6
    peak_end: int = 22

    @property
    def spread(self) -> float:
        """Saving per kWh moved from the peak to the off-peak band."""
        return self.peak_rate - self.offpeak_rate


DEFAULT_TARIFF = Tariff()

# Tariff applied to meters whose contracted code is missing or unknown.
FALLBACK_TARIFF_CODE = "TOU-STD"

# Longest run of readings without active power that gap repair fills, in rows.
MAX_GAP_ROWS = 15

# Valid voltage range in volts; both ends are valid.
VOLTAGE_MIN = 200.0
VOLTAGE_MAX = 260.0

# Shares of the water-heater circuit's peak energy moved off-peak, in percent.
SHIFT_PERCENTS = (0, 10, 25, 50, 75, 100)

# Years compared by the load-shift saving report.
SAVINGS_YEARS = (2007, 2008, 2009)

# A month is complete when it holds this many days' worth of readings.
COMPLETE_MONTH_DAYS = 25.0

# Dashboard range used when a saved view leaves either end open.
DASHBOARD_DEFAULT_START = _dt.date(2008, 1, 1)
DASHBOARD_DEFAULT_END = _dt.date(2008, 12, 31)
