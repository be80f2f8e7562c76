"""Default as-of times and date ranges for the predefined queries."""

from datetime import date, datetime, time

AS_OF = datetime(2024, 3, 10, 12, 30)
PREVIOUS_AS_OF = datetime(2024, 3, 9, 13, 30)
LOCAL_MORNING = time(5, 30)

FIRST_ARCHIVED_DAY = date(2024, 2, 12)
LAST_ARCHIVED_DAY = date(2024, 3, 12)

FIRST_PREDICTED_DAY = date(2024, 3, 4)
LAST_PREDICTED_DAY = date(2024, 3, 10)
