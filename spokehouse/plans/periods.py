"""Default dates for jobs. No rule reads the system clock, so every run is reproducible."""

from datetime import UTC, date, datetime

REPORT_YEAR = 2025

MID_YEAR_RUN = datetime(2025, 7, 1, tzinfo=UTC)
YEAR_END_RUN = datetime(2026, 1, 1, tzinfo=UTC)
EARLY_JANUARY_RUN = datetime(2026, 1, 11, tzinfo=UTC)
LATE_JANUARY_RUN = datetime(2026, 1, 21, tzinfo=UTC)
JANUARY_CLOSE_RUN = datetime(2026, 2, 1, tzinfo=UTC)

JANUARY_RUNS = (YEAR_END_RUN, EARLY_JANUARY_RUN, LATE_JANUARY_RUN, JANUARY_CLOSE_RUN)

RIDER_HISTORY_RUNS = (
    date(2025, 1, 1),
    date(2025, 5, 1),
    date(2025, 9, 1),
    date(2026, 1, 1),
)

# Train/test split dates: models are trained on rides before the cutoff and evaluated on the rest.
LAST_QUARTER_START = date(2025, 10, 1)
LAST_MONTH_START = date(2025, 12, 1)
