"""Default run parameters of the jobs.

They fix one run so that repeated runs give identical rows; a scheduler
passes its own values.
"""

from datetime import date, datetime, timezone

# Insert time stamped on curated rows by a run.
RUN_INSERTED_AT = datetime(2026, 10, 1, 0, 0, 0, tzinfo=timezone.utc)
# Load time stamped on raw rows landed by a run.
RUN_LOAD_TS = datetime(2026, 10, 1, 0, 0, 0, tzinfo=timezone.utc)
# Run day: the day whose trailing history a run fetches and reports on.
RUN_DAY = date(2026, 9, 30)
