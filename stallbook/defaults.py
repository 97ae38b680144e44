"""Default dates for reports and trial runs.

They describe a single cutover: the warehouse was last loaded on 1 December 2024, and the extracts of
31 December are loaded the following night. Scheduled jobs have no default dates.
"""

from datetime import date, datetime

RUN_TIME = datetime(2025, 1, 1, 2)
RERUN_TIME = datetime(2025, 1, 2, 2)

# Timestamp of the last load processed by the mart, and the refresh times used in replays.
WATERMARK = datetime(2024, 11, 1, 2)
REFRESH_TIMES = (datetime(2024, 9, 1), datetime(2024, 11, 21))
CRAFTSMAN_REFRESH_TIMES = (datetime(2024, 9, 1), datetime(2024, 12, 1))
BACKFILL_PERIODS = ("2024-08", "2024-10")

# Reports include orders created before this date.
REPORT_DATE = date(2024, 12, 1)

# Models train only on data available before these cutoffs, so later orders can be used for evaluation.
CUSTOMER_CUTOFF = date(2024, 9, 1)
COMPLETION_CUTOFF = date(2024, 7, 1)
RECOMMENDATION_CUTOFF = date(2024, 6, 1)
