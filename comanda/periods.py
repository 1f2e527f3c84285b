"""Default dates for the current reporting period. Jobs take their dates as arguments and never
read the wall clock, so reruns are deterministic."""

from datetime import date, datetime, timedelta, timezone

# The stored tables are complete up to this time. Later changes come from the logs.
LOG_START_TIME = datetime(2025, 5, 5, tzinfo=timezone.utc)

# End of the reporting period and of the logs.
PERIOD_END = datetime(2025, 5, 26, tzinfo=timezone.utc)

# Exports run at 02:00 every night.
LAST_EXPORT_TIME = PERIOD_END + timedelta(hours=2)
PREVIOUS_EXPORT_TIME = LAST_EXPORT_TIME - timedelta(days=1)

# Models are evaluated on the last two weeks for which ground truth is available.
HOLDOUT_START_TIME = LOG_START_TIME - timedelta(weeks=2)
FORECAST_START_DATE = date(2025, 5, 12)
