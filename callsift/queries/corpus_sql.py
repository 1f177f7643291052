"""DuckDB SQL for the corpus queries."""

WHITESPACE_CHARS = r"\t-\r\x1c-\x1f\x85\p{Z}"


def count_tokens(text_col: str) -> str:
    """Return a SQL expression that counts the whitespace-delimited tokens in a column."""
    return f"len(regexp_extract_all({text_col}, '[^{WHITESPACE_CHARS}]+'))::INT"


def _stratified_split_sql(source_sql: str, key_col: str) -> str:
    return f"""
    SELECT * EXCLUDE (place, size),
           CASE WHEN place <= 8 * size // 10 THEN 'train'
                WHEN place <= 9 * size // 10 THEN 'val' ELSE 'test' END AS split
    FROM (SELECT *, count(*) OVER (PARTITION BY label) AS size,
                 row_number() OVER (PARTITION BY label ORDER BY sha256('42:' || {key_col})) AS place
          FROM ({source_sql}))
    """


def _quality_checks_sql(layer: str, **violation_queries: str) -> str:
    counts_sql = " UNION ALL ".join(
        f"SELECT '{name}', ({sql})" for name, sql in violation_queries.items()
    )
    return f"""
    SELECT '{layer}' AS layer, check_name, 'error' AS severity, violations::BIGINT AS violations,
           violations = 0 AS passed
    FROM (SELECT 'required_columns' AS check_name, 0 AS violations UNION ALL {counts_sql})
    """


def _profile_sql(layer: str, source_sql: str, text_col: str, n_cols: int) -> str:
    return f"""
    WITH layer_rows AS (SELECT label, {count_tokens(text_col)} AS tokens FROM ({source_sql})),
    classes AS (SELECT label, count(*) AS n FROM layer_rows WHERE label IS NOT NULL GROUP BY label)
    SELECT '{layer}' AS layer, count(*) AS n_rows, {n_cols} AS n_cols,
           (SELECT coalesce(string_agg(label || ':' || n, ',' ORDER BY label), '') FROM classes)
               AS label_counts,
           (SELECT min(n) / max(n) FROM classes) AS balance_ratio,
           min(tokens) AS token_min, floor(quantile_cont(tokens, 0.5))::INT AS token_median,
           avg(tokens) AS token_mean, max(tokens) AS token_max
    FROM layer_rows
    """


_TEXT_CLEAN = f"""
trim(regexp_replace(regexp_replace(text, '<[^>]+>', ' ', 'g'), '[{WHITESPACE_CHARS}]+', ' ', 'g'), ' ')
"""
_ORIGIN = "split_part(source_file, '/', 1)"
_DEDUP_ORDER = "ORDER BY review_id, source_file, label, text"

INGEST_TEXT_DIRS = r"""
SELECT replace(file_path[:-5], '/', '_') AS review_id, content AS text,
       (split_part(file_path, '/', 2) = 'pos')::BIGINT AS label, file_path AS source_file
FROM review_files
WHERE regexp_full_match(file_path, '(train|test)/(pos|neg)/[^/._][^/]*\.txt') AND content <> ''
"""

PARQUET_LAYER_IO = "SELECT * FROM raw_reviews"

CLEAN_TEXT = f"SELECT review_id, {_TEXT_CLEAN} AS text_clean FROM raw_reviews"

ORIGIN_SPLIT = f"SELECT review_id, source_file, {_ORIGIN} AS split FROM raw_reviews"

FILTER_VALID_ROWS = f"""
SELECT *, {_TEXT_CLEAN} AS text_clean, {_ORIGIN} AS split
FROM raw_reviews WHERE label IN (0, 1) AND text_clean <> ''
"""

STREAM_CLEAN = FILTER_VALID_ROWS

BUILD_CLEAN_LAYER = f"""
SELECT * FROM ({FILTER_VALID_ROWS})
QUALIFY row_number() OVER (PARTITION BY text_clean {_DEDUP_ORDER}) = 1
"""

DEDUP_EXACT = f"SELECT text_clean, review_id, label FROM ({BUILD_CLEAN_LAYER})"

BUILD_TRAIN_READY_LAYER = f"""
SELECT *, len(string_split(text_clean, ' '))::INT AS token_count
FROM ({_stratified_split_sql(f"SELECT * EXCLUDE (split) FROM ({BUILD_CLEAN_LAYER})", "text_clean")})
"""

LAYERED_CORPUS_BUILD = f"""
WITH raw_reviews AS ({INGEST_TEXT_DIRS}),
gates AS (
    SELECT 1 AS place, 'raw' AS layer, count(*) > 0 AS ok,
           count(*) AS n, count(*) FILTER (label = 1) AS positives
    FROM raw_reviews
    UNION ALL
    SELECT 2, 'clean', count(*) FILTER (regexp_matches(text_clean, '<[a-zA-Z/]')) = 0,
           count(*), count(*) FILTER (label = 1)
    FROM ({BUILD_CLEAN_LAYER})
    UNION ALL
    SELECT 3, 'train_ready', count(DISTINCT split) = 3, count(*), count(*) FILTER (label = 1)
    FROM ({BUILD_TRAIN_READY_LAYER})
),
reach AS (SELECT *, place <= (SELECT coalesce(min(place), 3) FROM gates WHERE NOT ok) AS built
          FROM gates)
SELECT layer, CASE WHEN NOT built THEN 'skipped' WHEN ok THEN 'passed' ELSE 'failed' END AS status,
       CASE WHEN built THEN n END AS n_rows, CASE WHEN built THEN positives END AS n_positive
FROM reach
"""

VALIDATE_RAW = _quality_checks_sql(
    "raw",
    label_binary="SELECT count(*) FROM raw_reviews WHERE label IS NULL OR label NOT IN (0, 1)",
    has_rows="SELECT (count(*) = 0)::INT FROM raw_reviews",
)

_COUNT_CLEAN = f"SELECT count(*) FROM ({BUILD_CLEAN_LAYER})"

VALIDATE_CLEAN = _quality_checks_sql(
    "clean",
    text_not_null=f"{_COUNT_CLEAN} WHERE text_clean IS NULL",
    text_not_empty=f"{_COUNT_CLEAN} WHERE text_clean = ''",
    no_html=f"{_COUNT_CLEAN} WHERE regexp_matches(text_clean, '<[a-zA-Z/]')",
)

VALIDATE_TRAIN_READY = _quality_checks_sql(
    "train_ready",
    splits_complete=f"SELECT 3 - count(DISTINCT split) FROM ({BUILD_TRAIN_READY_LAYER})",
)

VALIDATE_LAYERS = (
    f"{VALIDATE_RAW} UNION ALL {VALIDATE_CLEAN} UNION ALL {VALIDATE_TRAIN_READY}"
)

PROFILE_LAYER = _profile_sql("labelled_reviews", "FROM labelled_reviews", "text", 5)

VALIDATION_REPORT = f"""
WITH verdicts AS (
    SELECT layer, bool_and(passed) AS passed,
           coalesce(string_agg(check_name, ',' ORDER BY check_name) FILTER (violations > 0), '')
               AS errors
    FROM ({VALIDATE_LAYERS}) GROUP BY layer
),
profiles AS (
    ({_profile_sql("raw", "FROM raw_reviews", "text", 4)})
    UNION ALL ({_profile_sql("clean", BUILD_CLEAN_LAYER, "text_clean", 6)})
    UNION ALL ({_profile_sql("train_ready", BUILD_TRAIN_READY_LAYER, "text_clean", 7)})
)
SELECT * FROM verdicts JOIN profiles USING (layer)
"""

CLEANING_LOSSES = f"""
WITH faults AS (
    SELECT *, {_TEXT_CLEAN} AS text_clean,
           CASE WHEN label IS NULL OR label NOT IN (0, 1) THEN 'bad_label'
                WHEN text IS NULL THEN 'null_text'
                WHEN text_clean = '' THEN 'empty_text' END AS fault
    FROM raw_reviews
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY fault, text_clean {_DEDUP_ORDER}) AS place
    FROM faults
)
SELECT {_ORIGIN} AS origin_split, coalesce(fault, if(place = 1, 'kept', 'duplicate')) AS outcome,
       count(*) AS n_rows
FROM ranked GROUP BY ALL
"""

LABEL_TOKEN_STATS = f"""
SELECT label, count(*) AS n_rows, avg(len(string_split(text_clean, ' '))) AS mean_tokens
FROM ({BUILD_CLEAN_LAYER}) GROUP BY label
"""

TOKEN_COUNT = (
    f"SELECT review_id, {count_tokens('text')} AS token_count FROM labelled_reviews"
)

SELECT_SPLITS = """
SELECT split, review_id, label FROM labelled_reviews WHERE split IN ('train', 'val', 'test')
"""

SPLIT_LABEL_COUNTS = """
SELECT split, label, count(*) AS n_rows,
       count(*) / sum(count(*)) OVER (PARTITION BY split) AS share_of_split,
       count(*) / sum(count(*)) OVER (PARTITION BY label) AS share_of_label
FROM labelled_reviews GROUP BY split, label
"""

STRATIFIED_SPLIT = _stratified_split_sql(
    "SELECT review_id, label FROM labelled_reviews", "review_id"
)

RANDOM_SPLIT = """
WITH draws AS (
    SELECT review_id, label, ('0x' || sha256('42:' || review_id)[:8])::BIGINT / 2 ** 32 AS draw,
           CASE WHEN draw < 0.8 THEN 'train' WHEN draw < 0.9 THEN 'val' ELSE 'test' END AS new_split
    FROM labelled_reviews
)
SELECT review_id, label, new_split, count(*) OVER (PARTITION BY new_split) AS split_rows FROM draws
"""

OVERSAMPLE_UNION = """
SELECT 'review' AS origin, review_id AS source_id, 1 AS copy_no, text, label
FROM labelled_reviews WHERE split = 'train'
UNION ALL
SELECT 'sentence', sentence_id::VARCHAR, unnest(generate_series(1, 100))::INT, text, label
FROM domain_sentences WHERE kind = 'training'
"""

KFOLD_ASSIGN = f"""
SELECT origin, source_id, label,
       ((row_number() OVER (
           PARTITION BY label
           ORDER BY origin, if(origin = 'sentence', source_id, NULL)::BIGINT, source_id
       ) - 1) % 5)::INT AS fold
FROM ({OVERSAMPLE_UNION}) WHERE copy_no = 1
"""

SHARD_ASSIGN = f"""
WITH shuffled AS (
    SELECT *, count(*) OVER () AS n,
           row_number() OVER (ORDER BY sha256(concat_ws(':', 42, origin, source_id, copy_no)))
               AS place
    FROM ({OVERSAMPLE_UNION})
)
SELECT origin, source_id, copy_no, label,
       CASE WHEN place <= (n + 2) // 3 THEN 0 WHEN place <= n - n // 3 THEN 1 ELSE 2 END AS shard
FROM shuffled
"""

QUANTILE_COHORT = f"""
SELECT *, token_count < quartile AS strictly_below
FROM (SELECT *, quantile_cont(token_count, 0.25) OVER (PARTITION BY split) AS quartile
      FROM (SELECT review_id, split, {count_tokens("text")} AS token_count FROM labelled_reviews))
WHERE token_count <= quartile
"""
