"""DuckDB SQL for the exact queries on stored predictions."""


def _support(label: int) -> str:
    return f"count(*) FILTER (label = {label})"


def _true_positives(label: int) -> str:
    return f"count(*) FILTER (label = {label} AND prediction = {label})"


def precision(label: int) -> str:
    """Return a SQL aggregate for a class's precision from ``label`` and ``prediction`` columns."""
    return f"coalesce({_true_positives(label)} / nullif(count(*) FILTER (prediction = {label}), 0), 0)"


def recall(label: int) -> str:
    """Return a SQL aggregate for a class's recall from ``label`` and ``prediction`` columns."""
    return f"coalesce({_true_positives(label)} / nullif({_support(label)}, 0), 0)"


def _f1(label: int) -> str:
    denominator = f"{precision(label)} + {recall(label)}"
    return f"coalesce(2 * {precision(label)} * {recall(label)} / nullif({denominator}, 0), 0)"


ACCURACY = "avg((label = prediction)::INT)"
WEIGHTED_F1 = f"({_f1(0)} * {_support(0)} + {_f1(1)} * {_support(1)}) / count(*)"

_GROUP_KEYS = "run_date, model_name, split"
_VALID_PREDICTIONS = (
    "(SELECT * FROM eval_predictions WHERE label IN (0, 1) AND prediction IN (0, 1))"
)
_SCORED_PREDICTIONS = (
    "(SELECT * FROM eval_predictions WHERE label IN (0, 1) AND score IS NOT NULL)"
)
_RUNS = "(SELECT DISTINCT run_date FROM eval_predictions)"

CONFUSION_MATRIX = f"""
SELECT {_GROUP_KEYS}, label, prediction, count(example_id) AS n_rows
FROM (SELECT *, unnest([0, 0, 1, 1])::BIGINT AS label, unnest([0, 1, 0, 1])::BIGINT AS prediction
      FROM (SELECT DISTINCT {_GROUP_KEYS} FROM {_VALID_PREDICTIONS}))
LEFT JOIN {_VALID_PREDICTIONS} USING ({_GROUP_KEYS}, label, prediction)
GROUP BY ALL
"""

ACCURACY_F1 = f"""
SELECT {_GROUP_KEYS}, count(*) AS n_rows, {ACCURACY} AS accuracy, {WEIGHTED_F1} AS weighted_f1
FROM {_VALID_PREDICTIONS} GROUP BY {_GROUP_KEYS}
"""

CLASS_REPORT = f"""
WITH classes AS (
    SELECT {_GROUP_KEYS}, 'negative' AS class_name, {precision(0)} AS "precision",
           {recall(0)} AS recall, {_f1(0)} AS f1, {_support(0)} AS support
    FROM {_VALID_PREDICTIONS} GROUP BY {_GROUP_KEYS}
    UNION ALL
    SELECT {_GROUP_KEYS}, 'positive', {precision(1)}, {recall(1)}, {_f1(1)}, {_support(1)}
    FROM {_VALID_PREDICTIONS} GROUP BY {_GROUP_KEYS}
)
SELECT * FROM classes
UNION ALL
SELECT {_GROUP_KEYS}, 'macro', avg("precision"), avg(recall), avg(f1), sum(support)::BIGINT
FROM classes GROUP BY {_GROUP_KEYS}
UNION ALL
SELECT {_GROUP_KEYS}, 'weighted', sum("precision" * support) / sum(support),
       sum(recall * support) / sum(support), sum(f1 * support) / sum(support), sum(support)::BIGINT
FROM classes GROUP BY {_GROUP_KEYS}
"""

ROC_CURVE = f"""
SELECT DISTINCT {_GROUP_KEYS}, score AS threshold,
       (sum(label) OVER above)::BIGINT AS true_positives,
       (sum(1 - label) OVER above)::BIGINT AS false_positives,
       true_positives / nullif(sum(label) OVER whole, 0) AS tpr,
       false_positives / nullif(sum(1 - label) OVER whole, 0) AS fpr
FROM {_SCORED_PREDICTIONS}
WINDOW whole AS (PARTITION BY {_GROUP_KEYS}), above AS (PARTITION BY {_GROUP_KEYS} ORDER BY score DESC)
"""

ROC_AUC = f"""
WITH ranked AS (
    SELECT *, rank() OVER (PARTITION BY {_GROUP_KEYS} ORDER BY score)
              + (count(*) OVER (PARTITION BY {_GROUP_KEYS}, score) - 1) / 2 AS mid_rank
    FROM {_SCORED_PREDICTIONS}
)
SELECT {_GROUP_KEYS}, {_support(1)} AS n_positive, {_support(0)} AS n_negative,
       (sum(mid_rank * label) - n_positive * (n_positive + 1) / 2)
           / nullif(n_positive * n_negative, 0) AS roc_auc
FROM ranked GROUP BY {_GROUP_KEYS}
"""

CALIBRATION_CURVE = f"""
WITH sorted AS (SELECT {_GROUP_KEYS}, list(score ORDER BY score) AS scores FROM {_SCORED_PREDICTIONS} GROUP BY ALL),
deciles AS (
    SELECT {_GROUP_KEYS},
           [scores[p // 10 + 1] + (scores[(p + 9) // 10 + 1] - scores[p // 10 + 1]) * (p % 10) / 10
            FOR p IN [k * (len(scores) - 1) FOR k IN range(1, 10)]] AS edges
    FROM sorted
)
SELECT {_GROUP_KEYS}, bin_no, count(*) AS n_rows, avg(score) AS mean_score, avg(label) AS positive_share
FROM (SELECT *, len([edge FOR edge IN edges IF edge < score])::INT AS bin_no
      FROM {_SCORED_PREDICTIONS} JOIN deciles USING ({_GROUP_KEYS}))
GROUP BY ALL
"""

COHORT_RECALL = f"""
SELECT run_date, model_name, {recall(0)} AS baseline_recall, quartile,
       count(*) FILTER (token_count <= quartile) AS cohort_size,
       coalesce(avg(1 - prediction) FILTER (token_count <= quartile AND label = 0), 0)
           AS cohort_recall,
       if(cohort_recall < 0.8, 'ModelQualityDrop', NULL) AS alert_name,
       if(cohort_recall < 0.8, 'critical', NULL) AS severity
FROM (SELECT *, quantile_cont(token_count, 0.25) OVER (PARTITION BY {_GROUP_KEYS}) AS quartile
      FROM {_VALID_PREDICTIONS} WHERE split = 'test')
GROUP BY run_date, model_name, quartile
"""

COMPARE_MODELS = f"""
SELECT run_date, model_name, accuracy, weighted_f1, roc_auc,
       row_number() OVER (
           PARTITION BY run_date
           ORDER BY round(weighted_f1, 4) DESC,
                    list_position(['logreg', 'linear_svc', 'naive_bayes'], model_name) NULLS LAST,
                    model_name
       ) = 1 AS is_best,
       accuracy / nullif(max(if(model_name = 'logreg', accuracy, NULL))
                         OVER (PARTITION BY run_date), 0) AS accuracy_ratio
FROM ({ACCURACY_F1}) LEFT JOIN ({ROC_AUC}) USING ({_GROUP_KEYS}) WHERE split = 'test'
"""

PROMOTION_GATE = f"""
SELECT run_date, max(weighted_f1) FILTER (model_name = 'logreg') AS champion_f1,
       max(weighted_f1) FILTER (model_name = 'tuned') AS challenger_f1,
       coalesce(challenger_f1 >= champion_f1 - 0.005, false) AS promote,
       if(promote, 'tuned', 'logreg') AS selected_model
FROM {_RUNS} LEFT JOIN (SELECT * FROM ({ACCURACY_F1}) WHERE split = 'test') USING (run_date)
GROUP BY run_date
"""

CV_PROMOTION_GATE = f"""
WITH folds AS (
    SELECT run_date, model_name, {WEIGHTED_F1} AS f1
    FROM {_VALID_PREDICTIONS} WHERE split = 'train' AND fold IS NOT NULL GROUP BY run_date, model_name, fold
)
SELECT run_date,
       avg(f1) FILTER (model_name = 'logreg') AS champion_mean_f1,
       stddev_pop(f1) FILTER (model_name = 'logreg') AS champion_std_f1,
       avg(f1) FILTER (model_name = 'tuned') AS challenger_mean_f1,
       stddev_pop(f1) FILTER (model_name = 'tuned') AS challenger_std_f1,
       coalesce(challenger_mean_f1 >= champion_mean_f1 - 0.01, false) AS promote
FROM {_RUNS} LEFT JOIN folds USING (run_date) GROUP BY run_date
"""
