"""DuckDB reference queries for the final output of the log streams."""

from marquee.plans.loading_sql import parse_double_sql, parse_bigint_sql, trim_sql

RELAYED_PAYLOADS = f"""
SELECT seq, {trim_sql("string_split(raw_line, 'MOVIE_RATING_PREFIX:')[2]")} AS payload
FROM app_log WHERE regexp_matches(raw_line, '(?s).MOVIE_RATING_PREFIX:')
"""

LOGGED_EVENTS = f"""
SELECT seq, {parse_bigint_sql("f[1]")} AS uid, {parse_bigint_sql("f[2]")} AS mid, {parse_double_sql("f[3]")} AS score, {parse_bigint_sql("f[4]")} AS ts
FROM (SELECT seq, string_split(payload, '|') AS f FROM ({RELAYED_PAYLOADS}))
WHERE len(f) = 4 AND uid IS NOT NULL AND mid IS NOT NULL AND score IS NOT NULL AND ts IS NOT NULL
"""

PARSED_PAYLOADS = f"""
SELECT seq, uid IS NOT NULL AS is_valid, uid, mid, score, ts
FROM ({RELAYED_PAYLOADS}) LEFT JOIN ({LOGGED_EVENTS}) USING (seq)
"""
