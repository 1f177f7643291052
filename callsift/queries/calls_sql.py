"""DuckDB reference SQL for the call text queries."""

from callsift.queries.models_sql import MODEL_WEIGHTS_TABLE, scored
from callsift.queries.monitoring_sql import DRIFT_METRICS

_REQUESTS = "SELECT DISTINCT *, request_id AS id FROM call_texts"
_TEXTS = f"{_REQUESTS} WHERE text IS NOT NULL"
_DECISION = """
probability, (probability > 0.5)::INT AS prediction,
greatest(probability, 1 - probability) AS confidence
"""

VALIDATE_REQUESTS = f"""
SELECT request_id, length(text)::INT AS n_chars,
       coalesce(n_chars BETWEEN 1 AND 10000, false) AS accepted,
       CASE WHEN text IS NULL THEN 'missing' WHEN n_chars = 0 THEN 'empty'
            WHEN n_chars > 10000 THEN 'too_long' END AS reason
FROM ({_REQUESTS})
"""

KEYWORD_TAGS = f"""
SELECT request_id, entry_id, kind, phrase,
       row_number() OVER (PARTITION BY request_id ORDER BY entry_id)::INT AS place
FROM ({_REQUESTS}) JOIN lexicon ON contains(lower(text), phrase)
WHERE kind IN ('urgency', 'medication')
"""

SCORE_TEXT = f"SELECT request_id, {_DECISION} FROM ({scored(_TEXTS)})"

SCORE_COMPACT = f"""
WITH model AS (SELECT * FROM ({MODEL_WEIGHTS_TABLE}) WHERE model_name = 'compact'),
listed AS (
    SELECT request_id, regexp_extract_all(lower(text), '[a-zà-ž'']+') AS tokens FROM ({_TEXTS})
),
pulls AS (
    SELECT request_id, sum(idf * coef) AS pull
    FROM (SELECT request_id, unnest(tokens) AS term FROM listed) JOIN model USING (term)
    GROUP BY request_id
)
SELECT request_id, len(tokens)::INT AS n_tokens, {_DECISION}
FROM (SELECT *, 1 / (1 + exp(-(SELECT max(bias) FROM model)
                             - coalesce(pull, 0) / nullif(len(tokens), 0))) AS probability
      FROM listed LEFT JOIN pulls USING (request_id))
"""

ANALYZE_TEXTS = f"""
SELECT request_id, instance_name, ts, if(prediction = 1, 'positive', 'negative') AS sentiment,
       round(confidence, 3) AS confidence, coalesce(tags, '') AS keywords
FROM ({_REQUESTS}) JOIN ({SCORE_TEXT}) USING (request_id)
LEFT JOIN (SELECT request_id, string_agg(kind || ':' || phrase, '|' ORDER BY place) AS tags
           FROM ({KEYWORD_TAGS}) GROUP BY request_id) USING (request_id)
WHERE length(text) BETWEEN 1 AND 10000
"""

STREAM_ANALYZE = ANALYZE_TEXTS

SCORER_AGREEMENT = f"""
SELECT sentiment AS full_sentiment,
       CASE prediction WHEN 1 THEN 'positive' WHEN 0 THEN 'negative' ELSE 'none' END
           AS compact_sentiment,
       count(*) AS n_requests, count(*) / sum(count(*)) OVER () AS share,
       full_sentiment = compact_sentiment AS agree
FROM ({ANALYZE_TEXTS}) JOIN ({SCORE_COMPACT}) USING (request_id)
GROUP BY sentiment, prediction
"""

TRIAGE_TREND = f"""
SELECT instance_name, timezone('UTC', ts)::DATE AS call_date,
       count(sentiment) AS n_accepted, count(*) - count(sentiment) AS n_rejected,
       count(*) FILTER (sentiment = 'negative') AS n_urgent,
       count(sentiment) FILTER (urgency) AS n_urgency_keyword,
       count(sentiment) FILTER (medication) AS n_medication_keyword,
       count(*) FILTER (urgency AND sentiment = 'positive') AS n_keyword_but_calm,
       n_urgent / nullif(n_accepted, 0) AS urgent_share
FROM ({_REQUESTS})
LEFT JOIN (SELECT request_id, sentiment FROM ({ANALYZE_TEXTS})) USING (request_id)
LEFT JOIN (SELECT request_id, bool_or(kind = 'urgency') AS urgency,
                  bool_or(kind = 'medication') AS medication
           FROM ({KEYWORD_TAGS}) GROUP BY request_id) USING (request_id)
GROUP BY instance_name, call_date
"""

_COMPARED = "SELECT * FROM clips WHERE compared"

TRANSCRIPT_TRIAGE_IMPACT = f"""
WITH clips AS (
    SELECT DISTINCT *, clip_id || ':' || model_name AS id,
           length(ref_text) BETWEEN 1 AND 10000 AND length(hyp_text) BETWEEN 1 AND 10000 AS compared
    FROM transcript_pairs
),
said AS ({scored(f"SELECT id, ref_text AS text FROM ({_COMPARED})")}),
heard AS ({scored(f"SELECT id, hyp_text AS text FROM ({_COMPARED})")}),
tags AS (
    SELECT id, count(*) AS found, count(*) FILTER (NOT contains(lower(hyp_text), phrase)) AS lost
    FROM ({_COMPARED}) JOIN lexicon ON kind = 'urgency' AND contains(lower(ref_text), phrase)
    GROUP BY id
)
SELECT model_name, count(*) AS n_clips, count(*) FILTER (compared) AS n_compared,
       count(*) FILTER (said.probability <= 0.5) AS n_urgent,
       count(*) FILTER (said.probability <= 0.5 AND heard.probability > 0.5) AS n_urgent_lost,
       count(*) FILTER (said.probability > 0.5 AND heard.probability <= 0.5) AS n_false_urgent,
       coalesce(sum(found), 0)::BIGINT AS n_keywords,
       coalesce(sum(lost), 0)::BIGINT AS n_keywords_lost
FROM clips LEFT JOIN said USING (id) LEFT JOIN heard USING (id) LEFT JOIN tags USING (id)
GROUP BY model_name
"""

STREAM_SCORE_AND_MONITOR = f"""
WITH recent AS (
    SELECT instance_name, count(*) AS requests_total,
           list(confidence ORDER BY ts DESC, request_id DESC)[:100] AS confidences,
           list((sentiment = 'positive')::INT ORDER BY ts DESC, request_id DESC)[:100] AS answers
    FROM ({ANALYZE_TEXTS}) GROUP BY instance_name
)
SELECT instance_name, requests_total, list_avg(confidences) AS avg_confidence, {DRIFT_METRICS}
FROM recent
"""

STREAM_SCORE_AND_ALERT = f"""
WITH checks AS (
    SELECT *, round(drift_score, 3) > 0.3 AS fired FROM ({STREAM_SCORE_AND_MONITOR})
), latest AS (
    SELECT instance_name, max(ts) AS last_ts FROM ({ANALYZE_TEXTS}) GROUP BY instance_name
)
SELECT instance_name, requests_total, drift_score, if(fired, 'ModelDrift', NULL) AS alert_name,
       if(fired, 'warning', NULL) AS severity, if(fired, last_ts, NULL) AS fired_at
FROM checks JOIN latest USING (instance_name)
"""
