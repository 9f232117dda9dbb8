"""DuckDB reference queries for the real-time pipeline's batch jobs, using full lists and event histories."""

ACCEPTED_EVENTS = "SELECT * FROM rating_events WHERE isfinite(score)"
TS_MILLIS = "CASE WHEN ts >= 100000000000 THEN ts ELSE ts * 1000 END"


def build_signed_in_requests_sql(endpoint: str) -> str:
    """Build SQL for an endpoint's requests from registered users that ask for at least one result."""
    return f"""
    SELECT request_id, site_requests.ts, username, uid, coalesce(num, 6) AS n
    FROM site_requests JOIN site_users USING (username) WHERE endpoint = '{endpoint}' AND n >= 1
    """


LOG_MESSAGES = rf"""
SELECT seq, 'MOVIE_RATING_PREFIX:' || concat_ws('|', uid, mid,
    CASE WHEN score = 0 OR abs(score) >= 0.001 AND abs(score) < 1e7 THEN CAST(score AS VARCHAR)
    ELSE regexp_replace(
        list_filter(list_transform(range(1, 17), lambda p: printf('%.' || p || 'E', score)),
                    lambda text: CAST(text AS DOUBLE) = score)[1], 'E\+?(-?)0*', 'E\1') END, ts) AS message
FROM ({ACCEPTED_EVENTS})
"""

BACKFILLED_QUEUES = f"""
SELECT uid, CAST(row_number() OVER (PARTITION BY uid ORDER BY ts_ms DESC, mid DESC, score DESC) AS INTEGER) AS rank,
       mid, score, ts_ms
FROM (SELECT *, {TS_MILLIS} AS ts_ms FROM ratings WHERE isfinite(score) AND ts >= 0) QUALIFY rank <= 40
"""

UNSEEN_CANDIDATES = f"""
WITH pairs AS (SELECT DISTINCT uid, mid FROM ({ACCEPTED_EVENTS}))
SELECT uid, mid, CAST(row_number() OVER (PARTITION BY uid, mid ORDER BY r DESC, rid) AS INTEGER) AS rank, rid, r
FROM pairs JOIN movie_neighbours USING (mid)
ANTI JOIN (SELECT uid, mid AS rid FROM ratings UNION ALL FROM pairs) USING (uid, rid) QUALIFY rank <= 20
"""

REPLAYED_LISTS = f"""
WITH timeline AS (SELECT *, row_number() OVER (PARTITION BY uid ORDER BY ts, seq) AS step FROM ({ACCEPTED_EVENTS})),
seen AS (
    SELECT uid, mid AS rid, min(step) AS since
    FROM (SELECT uid, mid, 0 AS step FROM ratings UNION ALL SELECT uid, mid, step FROM timeline) GROUP BY ALL),
candidates AS (
    SELECT seq, uid, step, rid FROM timeline JOIN movie_neighbours USING (mid) LEFT JOIN seen USING (uid, rid)
    WHERE since IS NULL OR since > step QUALIFY row_number() OVER (PARTITION BY seq ORDER BY r DESC, rid) <= 20),
history AS (SELECT uid, unnest(range(step, step + 21)) AS step, mid AS rated, score AS given FROM timeline),
scores AS (
    SELECT seq, uid, rid, round(avg(r * given) + log2(greatest(1, count(*) FILTER (given > 3)))
                                               - log2(greatest(1, count(*) FILTER (given <= 3))), 9) AS score
    FROM candidates JOIN history USING (uid, step)
    JOIN (SELECT mid AS rid, rid AS rated, r FROM movie_neighbours WHERE r > 0.6) USING (rid, rated) GROUP BY ALL)
SELECT seq, CAST(row_number() OVER (PARTITION BY seq ORDER BY score DESC, rid) AS INTEGER) AS rank, uid, rid, score
FROM scores
"""

REALTIME_HIT_RATES = f"""
WITH follow_ups AS (
    SELECT seq, lead(mid) OVER (PARTITION BY uid ORDER BY ts, seq) AS next_mid FROM ({ACCEPTED_EVENTS})
    QUALIFY next_mid IS NOT NULL),
places AS (
    SELECT seq, count(rank) AS length, min(rank) FILTER (rid = next_mid) AS place
    FROM follow_ups LEFT JOIN ({REPLAYED_LISTS}) USING (seq) GROUP BY seq)
SELECT list_size, count(seq) AS n_events, count(*) FILTER (length > 0) AS n_with_list,
       count(*) FILTER (place <= list_size) AS n_hits, n_hits / nullif(n_events, 0) AS hit_rate
FROM unnest([6, 20]) sizes(list_size) LEFT JOIN places ON true GROUP BY list_size
"""

LISTS_AT_REQUEST_TIME = f"""
WITH last_events AS (
    SELECT request_id, n, last(seq ORDER BY e.ts, seq) AS seq
    FROM ({build_signed_in_requests_sql("guess")}) a JOIN ({ACCEPTED_EVENTS}) e ON a.uid = e.uid AND e.ts::HUGEINT * 1000 <= a.ts
    GROUP BY request_id, n)
SELECT request_id, rank, seq, rid, score FROM last_events JOIN ({REPLAYED_LISTS}) USING (seq) WHERE rank <= n
"""

FINAL_LISTS = f"""
SELECT uid, coalesce(rank, 0) AS rank, rid, score
FROM (SELECT uid, last(seq ORDER BY ts, seq) AS seq FROM ({ACCEPTED_EVENTS}) GROUP BY uid)
LEFT JOIN ({REPLAYED_LISTS}) USING (uid, seq)
"""
