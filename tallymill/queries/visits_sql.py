"""DuckDB SQL queries for visit counter history."""

DISTINCT_VISITS = "SELECT DISTINCT * FROM visits WHERE counter_key IS NOT NULL"

RUNNING_COUNTS = f"""
SELECT visit_id, counter_key, make_timestamp(epoch_us(visit.ts)) AS ts,
    row_number() OVER (PARTITION BY counter_key ORDER BY visit.ts, visit_id) AS running_count
FROM ({DISTINCT_VISITS}) AS visit
"""

HOURLY_COUNTS = f"""
WITH hours AS (
    SELECT counter_key, date_trunc('hour', make_timestamp(epoch_us(ts))) AS hour_start, count(*) AS new_visits
    FROM ({DISTINCT_VISITS})
    GROUP BY ALL
)
SELECT counter_key, hour_start, new_visits,
    (coalesce(saved_count, 0) + sum(new_visits) OVER so_far)::BIGINT AS closing_count
FROM hours LEFT JOIN visit_counters USING (counter_key)
WINDOW so_far AS (PARTITION BY counter_key ORDER BY hour_start)
"""
