"""The business parameters of a run."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import asdict, dataclass, replace
from datetime import date, timedelta
from decimal import Decimal

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Settings:
    """Parameters shared by every model of a run.

    Attributes:
        as_of: The reporting date. Defaults to the last day of the loaded history, since
            a much later date would leave no open cycles to estimate.
        cycle_days: Length of a billing cycle.
        commission_rate: Share of a booked hour's price that is earned as commission.
        min_closed_cycles: Minimum number of closed cycles required to use a segment's burn curve.
        lookback_months: Fit curves only on cycles started within this many months; None for all.
    """

    as_of: date = date(2026, 4, 17)
    cycle_days: int = 28
    commission_rate: Decimal = Decimal("0.2")
    min_closed_cycles: int = 20
    lookback_months: int | None = None

    def __post_init__(self) -> None:
        if self.cycle_days < 1:
            raise ValueError(f"cycle_days must be at least 1, not {self.cycle_days}")
        if self.lookback_months is not None and self.lookback_months < 0:
            raise ValueError(
                f"lookback_months must not be negative, not {self.lookback_months}"
            )

    def on(self, as_of: date) -> Settings:
        """Return a copy with the given ``as_of`` date."""
        return replace(self, as_of=as_of)

    def on_today(self, spark: SparkSession) -> Settings:
        """Return a copy with ``as_of`` set to the current date in the session's time zone."""
        return self.on(spark.sql("SELECT current_date()").first()[0])

    def month_ends(self, count: int) -> list[date]:
        """Return the last ``count`` month-end dates before the ``as_of`` month, oldest first."""
        dates = [self.as_of]
        for _ in range(count):
            dates.append(dates[-1].replace(day=1) - timedelta(days=1))
        return dates[:0:-1]

    @property
    def training_cutoff(self) -> date:
        """The last month end of the training period, leaving two full months as a holdout."""
        return self.month_ends(3)[0]

    def as_text(self) -> dict[str, str]:
        """Serialize the settings to strings for a stored table's metadata."""
        return {name: str(value) for name, value in asdict(self).items()}

    @classmethod
    def from_text(cls, serialized: Mapping[str, str]) -> Settings:
        """Deserialize settings produced by ``as_text``."""
        lookback = serialized["lookback_months"]
        return cls(
            as_of=date.fromisoformat(serialized["as_of"]),
            cycle_days=int(serialized["cycle_days"]),
            commission_rate=Decimal(serialized["commission_rate"]),
            min_closed_cycles=int(serialized["min_closed_cycles"]),
            lookback_months=None if lookback == str(None) else int(lookback),
        )


DEFAULTS = Settings()
