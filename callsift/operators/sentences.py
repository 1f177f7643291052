"""Generate domain sentences for speech synthesis and list the clips they require."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    explode,
    greatest,
    inline,
    length,
    lit,
    lpad,
    pmod,
    printf,
    replace,
    struct,
    when,
)

from callsift.functions.arrays import array_literal
from callsift.operators.ordering import with_row_number
from callsift.runtime import materialize_lookup_table

# Maps each lexicon kind to its template slot, ordered from slowest to fastest varying.
SLOTS = {"person": "{p}", "symptom": "{s}", "medication": "{m}"}
# Phrases are joined to templates in buckets of about this size to support any lexicon size.
PHRASES_PER_LIST = 10_000
# A cached clip's path is this prefix + sentence number + variant suffix + ".wav".
CLIP_PREFIX = "synthetic/care_"
VARIANTS = (
    {"variant": "base", "suffix": "", "tempo": 1.0},
    {"variant": "slow", "suffix": "_slow", "tempo": 0.9},
    {"variant": "fast", "suffix": "_fast", "tempo": 1.1},
)


def with_variants(rows: DataFrame) -> DataFrame:
    """Explode each row into one row per ``variant``, with its ``suffix`` and ``tempo``."""
    variants = array_literal(
        VARIANTS, "struct<variant: string, suffix: string, tempo: double>"
    )
    return rows.select("*", inline(variants))


def _fill_slots(templates: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Explode each template over the phrases of every slot it contains."""
    slot_entries = lexicon.filter(col("kind").isin(*SLOTS))
    n_buckets = math.ceil(slot_entries.count() / PHRASES_PER_LIST) or 1
    phrases = slot_entries.groupBy("kind", "phrase").agg(
        F.min("entry_id").alias("entry_id")
    )
    buckets = phrases.groupBy(
        "kind", pmod(F.hash("phrase"), n_buckets).alias("list_no")
    )
    buckets = materialize_lookup_table(
        buckets.agg(collect_list(struct("entry_id", "phrase")).alias("choices"))
    )
    for kind, slot in SLOTS.items():
        has_slot = col("template_text").contains(slot)
        choices = when(has_slot, col("choices")).otherwise(F.slice("choices", 1, 1))
        templates = (
            templates.withColumn(
                "list_no", explode(array_literal(range(n_buckets), "int"))
            )
            .join(buckets.filter(col("kind") == kind), "list_no")
            .select(*templates.columns, inline(choices).alias(f"{kind}_no", kind))
        )
    return templates


def expand_templates(templates: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Render every slot combination and number the distinct sentences by first occurrence.

    A template fans out only over the slots it uses, so the cost is proportional to the output size.
    """
    # Substitute all slots in one pass so that slot markers inside a phrase are not expanded.
    pattern = replace("template_text", lit("%"), lit("%%"))
    for arg_index, slot in enumerate(SLOTS.values(), start=1):
        pattern = replace(pattern, lit(slot), lit(f"%{arg_index}$s"))
    combinations = _fill_slots(templates.withColumn("pattern", pattern), lexicon)
    order_cols = ["template_id", *(f"{kind}_no" for kind in SLOTS)]
    sentences = (
        combinations.groupBy(printf("pattern", *SLOTS).alias("sentence"))
        .agg(F.min(struct(*order_cols)).alias("first"))
        .select("sentence", "first.*")
    )
    numbered = with_row_number(sentences, [], order_cols, "sentence_no")
    return numbered.select("sentence_no", "sentence", "template_id")


def list_required_clips(sentences: DataFrame) -> DataFrame:
    """Return ``(file_path, sentence_no, sentence, variant, tempo)`` for every required clip."""
    sentence_no = col("sentence_no").cast("string")
    padded_no = lpad(sentence_no, greatest(length(sentence_no), lit(3)), "0")
    path = concat(lit(CLIP_PREFIX), padded_no, "suffix", lit(".wav"))
    return with_variants(sentences).select(
        path.alias("file_path"), "sentence_no", "sentence", "variant", "tempo"
    )


def filter_cached_clips(clips: DataFrame) -> DataFrame:
    """Filter to clips in the synthetic speech cache."""
    return clips.filter(col("file_path").startswith(CLIP_PREFIX))


def find_missing_clips(sentences: DataFrame, clips: DataFrame) -> DataFrame:
    """Return the required clips whose ``file_path`` is not in the cache."""
    return list_required_clips(sentences).join(
        filter_cached_clips(clips), "file_path", "left_anti"
    )
