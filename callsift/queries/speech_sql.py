"""DuckDB SQL for the speech queries that do not decode audio."""

_WORD_PATTERN = "[a-z0-9àáâäçèéêëìíîïñòóôöùúûü]+"


def _unnest_lexicon_sql(kind: str) -> str:
    return (
        f"unnest((SELECT list(lexicon) FROM lexicon WHERE kind = '{kind}')) AS {kind}"
    )


TEMPLATE_EXPAND = f"""
WITH combinations AS (
    SELECT template_id,
           replace(replace(replace(template_text, '{{p}}', person.phrase),
                           '{{s}}', symptom.phrase), '{{m}}', medication.phrase) AS sentence,
           row_number() OVER (
               ORDER BY template_id, person.entry_id, symptom.entry_id, medication.entry_id
           ) AS place
    FROM (SELECT *, {_unnest_lexicon_sql("medication")}
          FROM (SELECT *, {_unnest_lexicon_sql("symptom")}
                FROM (SELECT *, {_unnest_lexicon_sql("person")} FROM speech_templates)))
)
SELECT row_number() OVER (ORDER BY min(place)) - 1 AS sentence_no, sentence,
       min(template_id) AS template_id
FROM combinations GROUP BY sentence
"""

AUGMENT_PLAN = f"""
SELECT * FROM (
    SELECT printf('synthetic/care_%03d%s.wav', sentence_no, unnest(['', '_slow', '_fast']))
               AS file_path,
           sentence_no, sentence, unnest(['base', 'slow', 'fast']) AS variant,
           unnest([1.0, 0.9, 1.1])::DOUBLE AS tempo
    FROM ({TEMPLATE_EXPAND})
) WHERE file_path NOT IN (SELECT file_path FROM audio_clips)
"""

# The edit distance matrix is filled one anti-diagonal per step: cell i of diagonal d compares the
# first i reference words with the first d - i hypothesis words.
TRANSCRIPT_WER = f"""
WITH RECURSIVE clips AS MATERIALIZED (
    SELECT clip_id, model_name, if(audio_s > 0, decode_s / audio_s, NULL) AS rtf,
           regexp_extract_all(lower(coalesce(ref_text, '')), '{_WORD_PATTERN}') AS said,
           regexp_extract_all(lower(coalesce(hyp_text, '')), '{_WORD_PATTERN}') AS heard
    FROM (SELECT DISTINCT * FROM transcript_pairs)
),
diagonals AS (
    SELECT *, 0 AS d, []::INT[] AS older, [0] AS newer FROM clips
    UNION ALL
    SELECT clip_id, model_name, rtf, said, heard, d + 1, newer,
           [least(newer[i + 1] + 1, newer[i] + 1, older[i] + (said[i] <> heard[d + 1 - i])::INT)
            FOR i IN generate_series(0, least(d + 1, len(said)))]
    FROM diagonals WHERE d < len(said) + len(heard)
)
SELECT clip_id, model_name, len(said)::INT AS ref_words, len(heard)::INT AS hyp_words,
       newer[ref_words + 1] AS edits,
       if(ref_words > 0, edits / ref_words, (hyp_words > 0)::INT) AS wer, rtf
FROM diagonals WHERE d = len(said) + len(heard)
"""

TRANSCRIPT_SUMMARY = f"""
SELECT model_name, count(*) AS n_clips, avg(wer) AS mean_wer, avg(rtf) AS mean_rtf
FROM ({TRANSCRIPT_WER}) GROUP BY model_name
"""

SPEECH_EVALUATION = f"""
SELECT *, round(mean_wer, 4) < 0.5 AS meets_floor,
       round(mean_wer, 4) <= round(max(if(model_name = 'base', mean_wer, NULL)) OVER (), 4)
           AS no_worse_than_base
FROM ({TRANSCRIPT_SUMMARY})
"""

WER_BEFORE_AFTER = f"""
WITH errors AS MATERIALIZED ({TRANSCRIPT_WER})
SELECT clip_id, base.wer AS wer_before, tuned.wer AS wer_after,
       CASE WHEN wer_after < wer_before THEN 'better'
            WHEN wer_after > wer_before THEN 'worse' ELSE 'same' END AS outcome,
       avg(base.wer) OVER () AS mean_before, avg(tuned.wer) OVER () AS mean_after,
       round(mean_after, 4) <= round(mean_before, 4) AS passed
FROM errors AS base JOIN errors AS tuned USING (clip_id)
WHERE base.model_name = 'base' AND tuned.model_name = 'tuned'
"""
