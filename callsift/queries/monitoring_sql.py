"""DuckDB SQL for the exact monitoring and drift queries."""

from callsift.queries.corpus_sql import QUANTILE_COHORT, count_tokens

_DEDUPLICATED_LOG = "(SELECT DISTINCT * FROM request_log)"
_NEWEST_FIRST = "ORDER BY ts DESC, event_id DESC"

# Drift metric columns. Requires a list column named `answers` with the most recent predictions.
DRIFT_METRICS = """
coalesce(len(answers), 0)::INT AS drift_samples,
if(drift_samples < 10, 0, list_sum(answers) / drift_samples) AS positive_rate,
if(drift_samples < 10, 0, abs(positive_rate - 0.5)) AS drift_score,
CASE WHEN drift_samples < 10 THEN 'insufficient_data'
     WHEN positive_rate >= 0.8 OR positive_rate < 0.2 THEN 'drift' ELSE 'normal' END AS drift_status
"""

MONITOR_SNAPSHOT = f"""
WITH recent AS (
    SELECT instance_name, count(*) AS requests_total, count(*) FILTER (is_error) AS requests_errors,
           (epoch_us(max(ts)) - epoch_us(min(ts))) / 1e6 AS uptime_s,
           list_sort(list(latency_ms {_NEWEST_FIRST})[:200]) AS latencies,
           (list(confidence {_NEWEST_FIRST}) FILTER (NOT is_error AND confidence IS NOT NULL))[:100]
               AS confidences,
           (list(prediction {_NEWEST_FIRST}) FILTER (NOT is_error AND prediction IS NOT NULL))[:100]
               AS answers
    FROM {_DEDUPLICATED_LOG} GROUP BY instance_name
)
SELECT instance_name, requests_total, requests_errors,
       requests_errors / requests_total AS error_rate, uptime_s,
       latencies[len(latencies) // 2 + 1] AS p50_ms,
       latencies[95 * len(latencies) // 100 + 1] AS p95_ms,
       coalesce(list_avg(confidences), 0) AS avg_confidence, {DRIFT_METRICS}
FROM recent
"""

STREAM_MONITOR = MONITOR_SNAPSHOT

REQUEST_COUNTERS = f"""
SELECT instance_name, requests_total, requests_errors, error_rate, uptime_s
FROM ({MONITOR_SNAPSHOT})
"""

LATENCY_PERCENTILES = f"SELECT instance_name, p50_ms, p95_ms FROM ({MONITOR_SNAPSHOT})"

MEAN_CONFIDENCE = f"SELECT instance_name, avg_confidence FROM ({MONITOR_SNAPSHOT})"

OUTPUT_DRIFT = f"""
SELECT instance_name, drift_samples, positive_rate, drift_score, drift_status
FROM ({MONITOR_SNAPSHOT})
"""


def _rule_checks_sql(metrics_sql: str) -> str:
    return f"""
    SELECT *, round(metric_value, decimals) > threshold AS fired
    FROM (SELECT *, unnest(['HighErrorRate', 'HighLatency', 'ModelDrift']) AS rule_name,
                 unnest(['critical', 'warning', 'warning']) AS severity,
                 unnest([error_rate, p95_ms, drift_score]) AS metric_value,
                 unnest([0.05, 500, 0.3])::DOUBLE AS threshold, unnest([4, 2, 3]) AS decimals
          FROM ({metrics_sql}))
    """


ALERT_RULES = f"""
SELECT instance_name, rule_name, severity, metric_value, threshold, fired,
       if(fired, last_ts, NULL) AS fired_at
FROM ({_rule_checks_sql(MONITOR_SNAPSHOT)})
JOIN (SELECT instance_name, max(ts) AS last_ts FROM request_log GROUP BY ALL) USING (instance_name)
"""

STREAM_ALERTS = f"""
SELECT instance_name, rule_name, severity, metric_value, fired_at FROM ({ALERT_RULES}) WHERE fired
"""

_REPLAY = f"""
WITH steps AS (
    SELECT *, row_number() OVER history AS step,
           sum(is_error::INT) OVER history / step AS error_rate,
           list_sort(list(latency_ms) OVER (history ROWS 199 PRECEDING))
               [95 * least(step, 200) // 100 + 1] AS p95_ms
    FROM {_DEDUPLICATED_LOG} WINDOW history AS (PARTITION BY instance_name ORDER BY ts, event_id)
),
answers AS (
    SELECT instance_name, step, count(*) OVER latest AS samples,
           sum(prediction) OVER latest / samples AS rate
    FROM steps WHERE NOT is_error AND prediction IS NOT NULL
    WINDOW latest AS (PARTITION BY instance_name ORDER BY step ROWS 99 PRECEDING)
)
SELECT event_id, instance_name, ts, step, p95_ms, error_rate,
       if(samples >= 10, abs(rate - 0.5), 0) AS drift_score,
       if(samples >= 10, rate, 0) AS positive_rate
FROM steps ASOF LEFT JOIN answers USING (instance_name, step)
"""

METRIC_SERIES = f"SELECT * EXCLUDE (positive_rate) FROM ({_REPLAY})"

METRICS_SNAPSHOT_LOG = f"""
SELECT instance_name, to_timestamp((floor(epoch(ts) / 3600) + 1) * 3600) AS snapshot_at,
       step AS requests_total, error_rate, p95_ms, positive_rate
FROM ({_REPLAY}) QUALIFY step = max(step) OVER (PARTITION BY instance_name, snapshot_at)
"""

ALERT_EPISODES = f"""
WITH steps AS (
    SELECT *, lead(ts) OVER (PARTITION BY instance_name, rule_name ORDER BY step) AS next_ts,
           step - row_number() OVER (PARTITION BY instance_name, rule_name, fired ORDER BY step)
               AS episode
    FROM ({_rule_checks_sql(METRIC_SERIES)})
)
SELECT instance_name, rule_name, first(event_id ORDER BY step) AS first_event_id, severity,
       min(ts) AS fired_at, last(next_ts ORDER BY step) AS cleared_at,
       count(*) AS n_steps, max(metric_value) AS peak_value
FROM steps WHERE fired GROUP BY instance_name, rule_name, severity, episode
"""


def _request_rates_sql(condition: str) -> str:
    return f"""
    SELECT instance_name, to_timestamp((floor(epoch(ts) / 60) + ahead) * 60) AS window_end,
           count(*) FILTER (ahead = 1) AS requests_1m, requests_1m / 60 AS requests_per_second,
           count(*) AS requests_5m, count(*) FILTER (is_error) AS errors_5m,
           errors_5m / requests_5m AS error_ratio
    FROM (SELECT *, unnest([1, 2, 3, 4, 5]) AS ahead FROM {_DEDUPLICATED_LOG} WHERE {condition})
    GROUP BY instance_name, window_end
    """


REQUEST_RATES = _request_rates_sql("true")

STREAM_RATES = _request_rates_sql("epoch_us(logged_at) - epoch_us(ts) <= 600000000")

_BASELINE = (
    f"SELECT {count_tokens('text')} AS size FROM labelled_reviews WHERE split = 'train'"
)


def _psi_sql(samples_sql: str, group_key: str) -> str:
    return f"""
    WITH baseline AS MATERIALIZED ({_BASELINE}),
    edges AS (
        SELECT DISTINCT round(edge, 9) AS low
        FROM (SELECT unnest(quantile_cont(size::DOUBLE,
                  [0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1])) AS edge FROM baseline)
    ),
    bins AS (
        SELECT low, lead(low) OVER (ORDER BY low) AS high, max(low) OVER () AS top FROM edges
        QUALIFY high IS NOT NULL
    ),
    shares AS (
        SELECT *, (SELECT avg((size >= low AND (size < high OR size = high AND high = top))::INT)
                   FROM baseline) + 1e-6 AS expected
        FROM bins
    ),
    binned AS (
        SELECT {group_key}, bin.expected,
               avg((token_count >= bin.low AND (token_count < bin.high
                    OR token_count = bin.high AND bin.high = bin.top))::INT) + 1e-6 AS actual
        FROM (SELECT *, unnest((SELECT list(shares) FROM shares)) AS bin FROM {samples_sql})
        GROUP BY {group_key}, bin
    ),
    indices AS (
        SELECT {group_key}, n_current,
               CASE WHEN n_current = 0 OR (SELECT count(*) FROM baseline) = 0 THEN NULL
                    WHEN count(actual) < 2 THEN 0
                    ELSE sum((actual - expected) * ln(actual / expected)) END AS psi
        FROM (SELECT {group_key}, count(token_count) AS n_current FROM {samples_sql} GROUP BY {group_key})
        LEFT JOIN binned USING ({group_key}) GROUP BY {group_key}, n_current
    )
    SELECT *, CASE WHEN psi < 0.1 THEN 'stable' WHEN psi < 0.25 THEN 'slight'
                   WHEN psi >= 0.25 THEN 'significant' END AS verdict
    FROM indices
    """


def _ks_test_sql(samples_sql: str, group_key: str) -> str:
    return f"""
    WITH baseline AS (SELECT size, count(*) AS n FROM ({_BASELINE}) GROUP BY size),
    pooled AS (
        SELECT {group_key}, token_count AS size, (token_count IS NOT NULL)::INT AS ours, 0 AS theirs
        FROM {samples_sql}
        UNION ALL
        SELECT {group_key}, entry.size, 0, entry.n
        FROM (SELECT {group_key}, unnest((SELECT list(baseline) FROM baseline)) AS entry
              FROM (SELECT DISTINCT {group_key} FROM {samples_sql}))
    ),
    gaps AS (
        SELECT {group_key}, (sum(ours) OVER whole)::BIGINT AS m, (sum(theirs) OVER whole)::DOUBLE AS n,
               abs(sum(ours) OVER below / nullif(m, 0) - sum(theirs) OVER below / n) AS gap
        FROM pooled
        WINDOW whole AS (PARTITION BY {group_key}), below AS (PARTITION BY {group_key} ORDER BY size)
    ),
    widest AS (
        SELECT {group_key}, m, max(gap) AS ks_stat, ks_stat * sqrt(n * m / (n + m)) AS z
        FROM gaps GROUP BY {group_key}, m, n
    ),
    tails AS (
        SELECT *, 2 * list_sum([(-1) ** (k - 1) * exp(-2 * k * k * z * z) FOR k IN range(1, 101)])
                      AS tail
        FROM widest
    )
    SELECT {group_key}, m AS n_current, ks_stat,
           CASE WHEN z < 0.2 OR tail > 1 THEN 1 WHEN tail < 1e-300 THEN 0 ELSE tail END AS ks_p,
           ks_p < 0.05 AS shifted
    FROM tails
    """


PSI = _psi_sql(_DEDUPLICATED_LOG, "instance_name")

KS_TWO_SAMPLE = _ks_test_sql(_DEDUPLICATED_LOG, "instance_name")

RETRAIN_TRIGGER = f"""
SELECT instance_name, drift_score, psi,
       CASE WHEN round(drift_score, 3) > 0.3 AND psi > 0.2 THEN 'both'
            WHEN round(drift_score, 3) > 0.3 THEN 'output_drift'
            WHEN psi > 0.2 THEN 'input_drift' ELSE 'none' END AS reason,
       reason <> 'none' AS retrain_recommended
FROM ({MONITOR_SNAPSHOT}) JOIN ({PSI}) USING (instance_name)
"""

_TOKEN_COUNTS_WITH_DATE = f"""(
SELECT timezone('UTC', ts)::DATE AS request_date, token_count
FROM {_DEDUPLICATED_LOG} WHERE token_count IS NOT NULL
)"""

STREAM_INPUT_DRIFT = f"""
SELECT *, coalesce(psi > 0.2, false) AS retrain_recommended FROM ({_psi_sql(_TOKEN_COUNTS_WITH_DATE, "request_date")})
"""

_COHORTS = f"""(
SELECT 'test' AS cohort, {count_tokens("text")} AS token_count
FROM labelled_reviews WHERE split = 'test'
UNION ALL
SELECT 'short_test', token_count FROM ({QUANTILE_COHORT}) WHERE split = 'test' AND strictly_below
UNION ALL
SELECT unnest(['test', 'short_test']), NULL
)"""

DRIFT_REPORT = f"""
SELECT cohort, (SELECT count(*) FROM ({_BASELINE})) AS baseline_size, n_current AS cohort_size,
       psi, verdict, ks_stat, ks_p
FROM ({_psi_sql(_COHORTS, "cohort")}) JOIN ({_ks_test_sql(_COHORTS, "cohort")}) USING (cohort, n_current)
"""
