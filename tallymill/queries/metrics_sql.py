"""DuckDB reference SQL for the metric reports."""

ALL_LABELS = "instance, cpu, mode, namespace, pod, container"
CONTAINER_LABELS = "instance, namespace, pod, container"
IS_CPU = "metric = 'node_cpu_seconds_total'"
IS_IDLE = f"{IS_CPU} AND mode = 'idle'"
IS_MEMORY_AVAILABLE = "metric = 'node_memory_MemAvailable_bytes'"
IS_MEMORY_TOTAL = "metric = 'node_memory_MemTotal_bytes'"
IS_CONTAINER_MEMORY = (
    "metric = 'container_memory_working_set_bytes' AND pod <> '' AND container <> ''"
)
LATEST_TS = "(SELECT max(ts) FROM metric_samples)"

NORMALISED_SAMPLES = """
SELECT * REPLACE (
    coalesce(cpu, '') AS cpu, coalesce(mode, '') AS mode, coalesce(namespace, '') AS namespace,
    coalesce(pod, '') AS pod, coalesce(container, '') AS container
)
FROM metric_samples
"""


def in_last_minutes(minutes: int, column: str = "ts") -> str:
    """Build a predicate for the lookback window of ``minutes`` ending at the latest sample."""
    return f"epoch_us({column}) BETWEEN epoch_us({LATEST_TS}) - {minutes * 60_000_000} + 1 AND epoch_us({LATEST_TS})"


def select_samples(labels: str, condition: str) -> str:
    """Build a query for finite samples, deduplicated by series and timestamp."""
    return f"""
    SELECT {labels}, ts, max(value) AS value FROM ({NORMALISED_SAMPLES}) WHERE isfinite(value) AND {condition} GROUP BY ALL
    """


def expand_samples_to_grid(labels: str, condition: str) -> str:
    """Build a query that expands each sample to the ten evaluation timestamps whose lookback windows contain it."""
    return f"""
    SELECT *, make_timestamp(((epoch_us(ts) + 29999999) // 30000000 + unnest(range(10))) * 30000000) AS eval_ts
    FROM ({select_samples(labels, condition)})
    """


def select_rates(keys: str, source_query: str) -> str:
    """Build a query for the per-second rate of each group of samples, accounting for counter resets."""
    return f"""
    SELECT {keys}, count(*) AS sample_count,
        sum(CASE WHEN value < previous THEN value ELSE value - previous END)
            / ((max(epoch_us(ts)) - min(epoch_us(ts))) / 1e6) AS rate
    FROM (SELECT *, lag(value) OVER (PARTITION BY {keys} ORDER BY ts) AS previous FROM ({source_query}))
    GROUP BY {keys}
    HAVING count(*) >= 2
    """


def select_latest_values(keys: str, source_query: str) -> str:
    """Build a query for the latest value of each group of samples."""
    return (
        f"SELECT {keys}, arg_max(value, ts) AS value FROM ({source_query}) GROUP BY ALL"
    )


def band_expr(value: str, orange_threshold: int = 70, red_threshold: int = 90) -> str:
    """Build an expression that maps ``value`` to a green, orange or red threshold band."""
    return f"""
    CASE WHEN {value} >= {red_threshold} THEN 'red' WHEN {value} >= {orange_threshold} THEN 'orange'
        WHEN {value} < {orange_threshold} THEN 'green' END
    """


def select_cpu_utilisation(labels: str) -> str:
    """Build a query for each node's CPU utilisation at every evaluation timestamp."""
    return f"""
    SELECT instance, eval_ts, count(*) AS cpu_count, 100 * (1 - avg(rate)) AS cpu_pct
    FROM ({select_rates(f"{labels}, eval_ts", expand_samples_to_grid(labels, IS_IDLE))})
    GROUP BY ALL
    """


MISSING_RULES = {
    **{name: f"trim({name}, ' ') = ''" for name in ("metric", *ALL_LABELS.split(", "))},
    "ts": "false",
    "value": "isnan(value)",
    "received_at": "false",
}

MISSING_COUNTS = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, count(*) FILTER ({name} IS NULL OR {rule}) AS missing_count,
        greatest(count(*), 1) AS row_count
    FROM metric_samples
    """ for name, rule in MISSING_RULES.items())

MISSING_PROFILE = f"""
SELECT column_name, missing_count,
    ((20000 * missing_count + row_count) // (2 * row_count)) / 10000 AS missing_ratio,
    row_number() OVER (ORDER BY missing_count DESC, column_name)::INTEGER AS place
FROM ({MISSING_COUNTS})
"""

FEED_HEALTH = f"""
WITH feed AS (
    SELECT instance, count(*) AS row_count, count(*) FILTER (value IS NULL OR NOT isfinite(value)) AS unusable_rows,
        count(*) FILTER (epoch_us(received_at) - epoch_us(ts) > 600000000) AS late_rows
    FROM metric_samples
    GROUP BY instance
), pairs AS (
    SELECT instance, count(DISTINCT value) AS value_count,
        epoch_us(ts) - lag(epoch_us(ts)) OVER (PARTITION BY metric, {ALL_LABELS} ORDER BY ts) AS pause
    FROM ({NORMALISED_SAMPLES})
    WHERE isfinite(value)
    GROUP BY metric, {ALL_LABELS}, ts
)
SELECT instance, row_count, unusable_rows, late_rows,
    count(value_count) FILTER (pause IS NULL) AS series_count,
    count(value_count) AS sample_count,
    count(*) FILTER (value_count > 1) AS conflict_count,
    count(*) FILTER (pause > 300000000) AS gap_count
FROM feed LEFT JOIN pairs USING (instance)
GROUP BY ALL
"""

LATEST_AND_MEAN = f"""
SELECT metric, {ALL_LABELS}, count(*) AS sample_count, make_timestamp(epoch_us(max(ts))) AS latest_ts,
    arg_max(value, ts) AS latest_value, avg(value) AS mean_value
FROM ({select_samples(f"metric, {ALL_LABELS}", in_last_minutes(30))})
GROUP BY metric, {ALL_LABELS}
"""

CPU_RATES = select_rates(
    "instance, cpu, mode, eval_ts",
    expand_samples_to_grid("instance, cpu, mode", IS_CPU),
)

CPU_UTILISATION = f"SELECT *, {band_expr('round(cpu_pct, 6)')} AS band FROM ({select_cpu_utilisation('instance, cpu')})"

MEMORY_UTILISATION = f"""
SELECT instance, make_timestamp(epoch_us(ts)) AS ts, available.value AS available_bytes, total.value AS total_bytes,
    100 * (1 - available.value / nullif(total.value, 0)) AS memory_pct, {band_expr("round(memory_pct, 6)")} AS band
FROM ({select_samples("instance", IS_MEMORY_AVAILABLE)}) AS available
JOIN ({select_samples("instance", IS_MEMORY_TOTAL)}) AS total USING (instance, ts)
"""

CPU_MODE_BREAKDOWN = f"""
WITH steps AS (
    SELECT *, lag(value) OVER (PARTITION BY instance, cpu, mode ORDER BY ts) AS previous
    FROM ({select_samples("instance, cpu, mode", IS_CPU)})
), hours AS (
    SELECT instance, date_trunc('hour', make_timestamp(epoch_us(ts))) AS hour_start, mode,
        sum(CASE WHEN value < previous THEN value ELSE value - previous END) AS cpu_seconds,
        count(*) FILTER (value < previous) AS reset_count
    FROM steps
    WHERE previous IS NOT NULL
    GROUP BY ALL
)
SELECT *, coalesce(cpu_seconds / nullif(sum(cpu_seconds) OVER (PARTITION BY instance, hour_start), 0), 0) AS mode_share
FROM hours
"""

CPU_PRESSURE_EPISODES = f"""
WITH pressed AS (
    SELECT instance, eval_ts, round(cpu_pct, 6) AS pct,
        epoch_us(eval_ts) // 30000000 - row_number() OVER (PARTITION BY instance ORDER BY eval_ts) AS episode
    FROM ({select_cpu_utilisation("instance, cpu")})
    WHERE round(cpu_pct, 6) >= 70
)
SELECT instance, min(eval_ts) AS start_ts, max(eval_ts) AS end_ts, count(*) AS point_count,
    count(*) FILTER (pct >= 90) AS red_points, max(pct) AS peak_pct
FROM pressed
GROUP BY instance, episode
"""

TOP_PODS = f"""
WITH pods AS (
    SELECT namespace, pod, sum(value) / 1048576 AS memory_mib
    FROM ({select_latest_values(CONTAINER_LABELS, select_samples(CONTAINER_LABELS, f"{IS_CONTAINER_MEMORY} AND {in_last_minutes(5)}"))})
    GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY memory_mib DESC, namespace, pod)::INTEGER AS place, *,
    {band_expr("memory_mib", 300, 600)} AS band
FROM pods
QUALIFY place <= 20
"""

POD_MEMORY_HISTORY = f"""
WITH pods AS (
    SELECT namespace, pod, eval_ts, count(*) AS series_count, sum(value) / 1048576 AS memory_mib
    FROM ({select_latest_values(f"{CONTAINER_LABELS}, eval_ts", expand_samples_to_grid(CONTAINER_LABELS, IS_CONTAINER_MEMORY))})
    GROUP BY ALL
)
SELECT *, {band_expr("memory_mib", 300, 600)} AS band,
    CASE WHEN row_number() OVER largest <= 20 THEN row_number() OVER largest END::INTEGER AS top_place
FROM pods
WINDOW largest AS (PARTITION BY eval_ts ORDER BY memory_mib DESC, namespace, pod)
"""

CONTAINER_WINDOWS = f"""
SELECT {CONTAINER_LABELS}, eval_ts, count(*) AS sample_count,
    min(value) / 1048576 AS min_mib, max(value) / 1048576 AS max_mib, avg(value) / 1048576 AS mean_mib
FROM ({expand_samples_to_grid(CONTAINER_LABELS, IS_CONTAINER_MEMORY)})
GROUP BY ALL
"""

CURRENT_CONTAINERS = select_latest_values(
    ALL_LABELS,
    select_samples(ALL_LABELS, f"{IS_CONTAINER_MEMORY} AND {in_last_minutes(5)}"),
)

NODE_OVERVIEW = f"""
WITH idle AS (
    SELECT instance, avg(rate) AS rate
    FROM ({select_rates(ALL_LABELS, select_samples(ALL_LABELS, f"{IS_IDLE} AND {in_last_minutes(5)}"))})
    GROUP BY instance
), pods AS (
    SELECT instance, count(DISTINCT (namespace, pod)) AS pods, sum(value) AS bytes
    FROM ({CURRENT_CONTAINERS})
    GROUP BY instance
),
available AS ({select_latest_values("instance", select_samples("instance", f"{IS_MEMORY_AVAILABLE} AND {in_last_minutes(5)}"))}),
total AS ({select_latest_values("instance", select_samples("instance", f"{IS_MEMORY_TOTAL} AND {in_last_minutes(5)}"))})
SELECT instance, 100 * (1 - rate) AS cpu_pct, 100 * (1 - available.value / nullif(total.value, 0)) AS memory_pct,
    coalesce(pods.pods, 0) AS pod_count, coalesce(bytes, 0) / 1048576 AS pod_memory_mib
FROM (SELECT DISTINCT instance FROM metric_samples)
LEFT JOIN idle USING (instance)
LEFT JOIN available USING (instance)
LEFT JOIN total USING (instance)
LEFT JOIN pods USING (instance)
"""

NODE_POINTS = f"""
WITH available AS ({select_latest_values("instance, eval_ts", expand_samples_to_grid("instance", IS_MEMORY_AVAILABLE))}),
total AS ({select_latest_values("instance, eval_ts", expand_samples_to_grid("instance", IS_MEMORY_TOTAL))}),
curves AS (
    SELECT 'cpu' AS panel, instance AS legend, eval_ts, cpu_pct AS value FROM ({select_cpu_utilisation(ALL_LABELS)})
    UNION ALL
    SELECT 'memory', instance, eval_ts, 100 * (1 - available.value / total.value)
    FROM available JOIN total USING (instance, eval_ts)
    WHERE total.value <> 0
)
SELECT * FROM curves WHERE {in_last_minutes(30, "eval_ts")}
"""

DASHBOARD_LEGENDS = f"""
WITH curves AS (
    SELECT panel, legend, arg_max(value, eval_ts) AS latest_value, avg(value) AS mean_value
    FROM ({NODE_POINTS})
    GROUP BY ALL
), bars AS (
    SELECT namespace || '/' || pod AS legend, sum(value) / 1048576 AS latest_value
    FROM ({CURRENT_CONTAINERS})
    GROUP BY ALL
    ORDER BY latest_value DESC, legend
    LIMIT 20
)
SELECT *, {band_expr("round(latest_value, 6)")} AS band FROM curves
UNION ALL
SELECT 'pods', legend, latest_value, NULL, {band_expr("round(latest_value, 6)", 300, 600)} FROM bars
"""
