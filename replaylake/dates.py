"""Date ranges that select the run dates a job processes."""

from dataclasses import dataclass
from datetime import date, timedelta


@dataclass(frozen=True)
class DateRange:
    """An inclusive range from ``first_date`` to ``last_date``. None leaves that end unbounded."""

    first_date: date | None = None
    last_date: date | None = None

    def __post_init__(self):
        if self.first_date and self.last_date and self.last_date < self.first_date:
            raise ValueError(
                f"The range ends on {self.last_date}, before it starts on {self.first_date}"
            )

    @classmethod
    def day(cls, run_date: date) -> "DateRange":
        """Create a range containing only ``run_date``."""
        return cls(run_date, run_date)

    @property
    def is_everything(self) -> bool:
        """Whether the range is unbounded at both ends."""
        return not (self.first_date or self.last_date)

    @property
    def is_one_day(self) -> bool:
        """Whether the range contains exactly one date."""
        return self.first_date is not None and self.first_date == self.last_date

    def __contains__(self, day: date) -> bool:
        return (self.first_date or day) <= day <= (self.last_date or day)

    def covers(self, column: str = "ds", prefix: str = "") -> str:
        """Build a SQL predicate for this range that can be pushed down to scans.

        Values in ``column`` must start with ``prefix``, immediately followed by a date.
        """
        predicates = ["true"]
        if self.first_date:
            predicates.append(f"{column} >= '{prefix}{self.first_date}'")
        if self.last_date:
            predicates.append(
                f"{column} < '{prefix}{self.last_date + timedelta(days=1)}'"
            )
        return " AND ".join(predicates)


ALL_DATES = DateRange()
