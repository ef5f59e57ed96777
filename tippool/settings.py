"""Business rules that affect results, and defaults for the daily run."""

import os
from datetime import date, datetime, timedelta, timezone

# Fraction of gross sales added to the tip pool as automatic gratuity.
GRATUITY_RATE = 0.19
# A closed shift with fewer hours than this is an early clock-out.
EXPECTED_HOURS = 8.0
# After this many hours the clock-out counts as missed; a later one does not close the shift.
MAX_SHIFT_HOURS = 24
# Maximum difference between a day's payouts and its tip pool that still passes reconciliation.
TOLERANCE_CENTS = 2
# Fallback for employees with no role in the roster.
DEFAULT_ROLE = "server"

RUN_DATE_ENV_VAR = "TIPPOOL_RUN_DATE"


def default_run_date() -> date:
    """Return the date in the ``TIPPOOL_RUN_DATE`` environment variable, or yesterday if unset."""
    return resolve_run_date(os.environ.get(RUN_DATE_ENV_VAR), date.today())


def resolve_run_date(override: str | None, today: date) -> date:
    """Parse ``override`` as YYYY-MM-DD, or return the day before ``today`` if it is blank.

    Raises ``ValueError`` if the override is malformed.
    """
    value = (override or "").strip()
    return (
        datetime.strptime(value, "%Y-%m-%d").date()
        if value
        else today - timedelta(days=1)
    )


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, matching stored load timestamps."""
    return datetime.now(timezone.utc).replace(tzinfo=None)
