"""DuckDB reference queries for the final recent-rating queues and real-time recommendations."""

from marquee.plans.realtime_sql import ACCEPTED_EVENTS, FINAL_LISTS
from marquee.streaming.log_sql import LOGGED_EVENTS

FINAL_QUEUES = f"""
SELECT uid, CAST(row_number() OVER (PARTITION BY uid ORDER BY ts DESC, seq DESC) AS INTEGER) AS rank,
       seq, mid, score, ts, rank <= 21 AS in_history
FROM ({ACCEPTED_EVENTS}) QUALIFY rank <= 40
"""

LISTS_FROM_EVENTS = FINAL_LISTS
LISTS_FROM_LOG = (
    f"WITH rating_events AS ({LOGGED_EVENTS}) SELECT * FROM ({FINAL_LISTS})"
)
