"""DuckDB SQL for the feature and model queries that do not require iterative training."""

from callsift.queries.corpus_sql import OVERSAMPLE_UNION
from callsift.queries.evaluation_sql import ACCURACY, WEIGHTED_F1, precision, recall
from callsift.queries.speech_sql import TRANSCRIPT_SUMMARY


def term_counts(source_sql: str) -> str:
    """Return SQL that counts n-grams in ``(id, text)`` as ``(id, term, n_words, term_count)``."""
    return rf"""
    WITH listed AS (
        SELECT id, regexp_extract_all(lower(text), '[\p{{L}}\p{{N}}_]{{2,}}') AS found
        FROM ({source_sql})
    ),
    placed AS (SELECT id, unnest(found) AS word, generate_subscripts(found, 1) AS place FROM listed)
    SELECT id, term, n_words, count(*) AS term_count
    FROM (SELECT id, word AS term, 1 AS n_words FROM placed
          UNION ALL
          SELECT id, word || ' ' || lead(word) OVER (PARTITION BY id ORDER BY place), 2 FROM placed)
    WHERE term IS NOT NULL GROUP BY ALL
    """


_REVIEWS = "SELECT review_id AS id, text FROM labelled_reviews"
_TRAINING_SET = f"""
SELECT concat_ws(':', origin, source_id, copy_no) AS id, text, label FROM ({OVERSAMPLE_UNION})
"""

NGRAM_TERMS = (
    f"SELECT id AS review_id, term, n_words, term_count FROM ({term_counts(_REVIEWS)})"
)

VOCABULARY = f"""
SELECT term, (row_number() OVER (ORDER BY term) - 1)::INT AS term_index, total_count, doc_count,
       ln((1 + (SELECT count(*) FROM ({_TRAINING_SET}))) / (1 + doc_count)) + 1 AS idf
FROM (SELECT term, sum(term_count)::BIGINT AS total_count, count(*) AS doc_count
      FROM ({term_counts(_TRAINING_SET)})
      GROUP BY term HAVING doc_count >= 2 ORDER BY total_count DESC, term LIMIT 5000)
"""


def _tfidf_weights_sql(source_sql: str) -> str:
    return f"""
    SELECT id, term, term_index,
           term_count * idf / sqrt(sum((term_count * idf) ** 2) OVER (PARTITION BY id)) AS weight
    FROM ({term_counts(source_sql)}) JOIN ({VOCABULARY}) USING (term)
    """


TFIDF = f"SELECT id AS review_id, term, term_index, weight FROM ({_tfidf_weights_sql(_REVIEWS)})"

TRAIN_NAIVE_BAYES = f"""
WITH examples AS ({_TRAINING_SET}),
priors AS (
    SELECT label, ln(count(*) / (SELECT count(*) FROM examples)) AS log_prior
    FROM examples GROUP BY label
),
grid AS (SELECT *, unnest((SELECT list(term) FROM ({VOCABULARY}))) AS term FROM priors),
sums AS (
    SELECT label, term, sum(weight) AS total
    FROM ({_tfidf_weights_sql("FROM examples")}) JOIN examples USING (id) GROUP BY ALL
)
SELECT label, term, coalesce(total, 0) AS weight_sum,
       ln((weight_sum + 1) / sum(weight_sum + 1) OVER (PARTITION BY label)) AS log_prob, log_prior
FROM grid LEFT JOIN sums USING (label, term)
"""

VALIDATE_MODEL_EXPORTS = """
WITH parsed AS (SELECT model_name, try_cast(payload AS JSON) AS doc FROM model_exports),
sizes AS (
    SELECT model_name,
           coalesce(array_to_string(
               [name FOR name IN ['bias', 'classes', 'coef', 'idf', 'vocab']
                IF coalesce(json_type(doc, '$.' || name), 'NULL') = 'NULL'], ','), '')
               AS missing_fields,
           len(json_keys(doc, '$.vocab'))::INT AS n_vocab,
           json_array_length(doc, '$.idf')::INT AS n_idf,
           json_array_length(doc, '$.coef')::INT AS n_coef
    FROM parsed WHERE json_type(doc) = 'OBJECT'
)
SELECT model_name,
       CASE WHEN missing_fields IS NULL THEN 'unreadable'
            WHEN missing_fields <> '' THEN 'missing_fields'
            WHEN n_vocab = n_idf AND n_idf = n_coef THEN 'valid' ELSE 'size_mismatch' END AS status,
       missing_fields, n_vocab, n_idf, n_coef
FROM parsed LEFT JOIN sizes USING (model_name)
"""

MODEL_WEIGHTS_TABLE = f"""
WITH valid AS MATERIALIZED (
    SELECT model_name, payload
    FROM model_exports JOIN ({VALIDATE_MODEL_EXPORTS}) USING (model_name) WHERE status = 'valid'
),
named AS (
    SELECT model_name, (payload ->> 'bias')::DOUBLE AS bias,
           unnest(map_entries((payload -> 'vocab')::MAP(VARCHAR, INT))) AS entry
    FROM valid
),
numbers AS (
    SELECT model_name, unnest(range(json_array_length(payload, '$.idf')::INT))::INT AS term_index,
           unnest((payload -> 'idf')::DOUBLE[]) AS idf,
           unnest((payload -> 'coef')::DOUBLE[]) AS coef
    FROM valid
)
SELECT model_name, term, term_index, idf, coef, bias
FROM (SELECT *, entry.key AS term, entry.value AS term_index FROM named)
JOIN numbers USING (model_name, term_index)
"""

TOP_TERMS = f"""
SELECT model_name, direction,
       row_number() OVER (PARTITION BY model_name, direction
                          ORDER BY if(direction = 'urgent', coef, -coef), term)::INT AS place,
       term, coef
FROM (SELECT *, unnest(['urgent', 'calm']) AS direction FROM ({MODEL_WEIGHTS_TABLE}))
QUALIFY place <= 12
"""


def scored(source_sql: str) -> str:
    """Return SQL that adds the full model's ``probability`` to rows with ``id`` and ``text``."""
    return f"""
    SELECT * EXCLUDE (pull),
           1 / (1 + exp(-coalesce(pull, 0) - (
               SELECT max(bias) FROM ({MODEL_WEIGHTS_TABLE}) WHERE model_name = 'full'
           ))) AS probability
    FROM ({source_sql}) LEFT JOIN (
        SELECT id, sum(term_count * idf * coef) / sqrt(sum((term_count * idf) ** 2)) AS pull
        FROM ({term_counts(source_sql)}) JOIN ({MODEL_WEIGHTS_TABLE}) USING (term)
        WHERE model_name = 'full' GROUP BY id
    ) USING (id)
    """


_MAJORITY_LABEL = f"(SELECT (2 * sum(label) > count(*))::INT FROM ({OVERSAMPLE_UNION}))"
_HELD_OUT = """
SELECT split || review_id AS id, split AS eval_set, text, label
FROM labelled_reviews WHERE split IN ('val', 'test')
UNION ALL
SELECT kind || sentence_id, kind, text, label FROM domain_sentences WHERE kind = 'must_pass'
"""

MAJORITY_BASELINE = f"""
SELECT split, count(*) AS n_rows, majority_label,
       avg((label = majority_label)::INT) AS baseline_accuracy
FROM (SELECT *, {_MAJORITY_LABEL} AS majority_label FROM labelled_reviews WHERE split IN ('val', 'test'))
GROUP BY split, majority_label
"""

EVALUATE_STORED_MODEL = f"""
SELECT eval_set, count(*) AS n_rows, count(*) FILTER (label <> prediction) AS n_wrong,
       {ACCURACY} AS accuracy, {WEIGHTED_F1} AS weighted_f1,
       {precision(0)} AS urgent_precision, {recall(0)} AS urgent_recall, majority_label,
       avg((label = majority_label)::INT) AS baseline_accuracy, accuracy - baseline_accuracy AS lift
FROM (SELECT *, (probability > 0.5)::INT AS prediction, {_MAJORITY_LABEL} AS majority_label
      FROM ({scored(_HELD_OUT)}))
GROUP BY eval_set, majority_label
"""

ACCEPTANCE_CHECKS = f"""
WITH text_model AS MATERIALIZED ({EVALUATE_STORED_MODEL}),
speech_models AS MATERIALIZED ({TRANSCRIPT_SUMMARY}),
observations AS (
    SELECT 'val_accuracy' AS check_name, 'error' AS severity,
           (SELECT accuracy FROM text_model WHERE eval_set = 'val') AS observed,
           0.7::DOUBLE AS limit_value
    UNION ALL SELECT 'test_accuracy', 'error',
           (SELECT accuracy FROM text_model WHERE eval_set = 'test'), 0.8
    UNION ALL SELECT 'must_pass_failures', 'warning',
           coalesce((SELECT n_wrong FROM text_model WHERE eval_set = 'must_pass'), 0), 0
    UNION ALL SELECT 'wer_floor', 'error',
           (SELECT mean_wer FROM speech_models WHERE model_name = 'tuned'), 0.5
    UNION ALL SELECT 'wer_no_worse', 'error',
           (SELECT mean_wer FROM speech_models WHERE model_name = 'tuned'),
           (SELECT mean_wer FROM speech_models WHERE model_name = 'base')
),
checked AS (
    SELECT *, coalesce(CASE check_name
        WHEN 'val_accuracy' THEN round(observed, 4) >= limit_value
        WHEN 'test_accuracy' THEN observed >= limit_value
        WHEN 'must_pass_failures' THEN observed <= limit_value
        WHEN 'wer_floor' THEN round(observed, 4) < limit_value
        ELSE round(observed, 4) <= round(limit_value, 4) END, false) AS passed
    FROM observations
)
SELECT *, bool_and(passed OR severity <> 'error') OVER () AS release_ok FROM checked
"""
