"""Approximate statistics for text columns using fixed-size sketches, for when exact term counts are too expensive."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    coalesce,
    col,
    concat,
    count,
    count_if,
    dense_rank,
    desc,
    explode_outer,
    floor,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    posexplode_outer,
    size,
    spark_partition_id,
    when,
    xxhash64,
)

from formlens.functions.answers import tokenize, word_count
from formlens.operators.ranking import top_k_per_group
from formlens.operators.vocabulary import TextSetting, unpivot_texts, with_terms
from formlens.runtime import materialise, with_placeholders

# A frequent-items sketch that tracks m items has an error of at most FREQUENT_ITEMS_ERROR / m of all occurrences.
FREQUENT_ITEMS_ERROR = 2.625
COUNT_ERROR = 0.00005

# Sketches from this many tasks are merged before the final merge, so that no single task reads them all.
SKETCHES_PER_MERGE = 256

# 2^14 registers give distinct counts a standard error of 0.8%.
HLL_LOG_REGISTERS = 14

# A KLL quantile sketch of this size has a rank error of about 0.1%.
KLL_SIZE = 2_000


def _merge_group_id() -> Column:
    return floor(spark_partition_id() / SKETCHES_PER_MERGE).alias("merge_no")


def _sample_terms(occurrences: DataFrame, n_terms: int) -> DataFrame:
    """Return each question's ``n_terms`` lowest-hash terms with counts. Each task shuffles only its local lowest."""
    hash_rank = dense_rank().over(
        Window.partitionBy("question").orderBy(xxhash64("term"), "term")
    )
    return (
        occurrences.withColumn("place", hash_rank)
        .filter(col("place") <= n_terms)
        .groupBy("question", "term")
        .count()
    )


def frequent_terms(
    df: DataFrame,
    text_cols: Sequence[str],
    setting: TextSetting,
    error: float = COUNT_ERROR,
) -> DataFrame:
    """Return each question's most frequent terms, with counts accurate to ``error`` times its total occurrences.

    Only sketches are shuffled. A sketch reports only terms whose counts exceed its error bound. If there are too
    few, all other terms are equally frequent within that bound, so any of them may fill the remaining ranks.
    """
    n_terms = setting.max_features
    max_items_tracked = max(math.ceil(FREQUENT_ITEMS_ERROR / error), 2 * n_terms)

    def explode_terms(questions: Sequence[str]) -> DataFrame:
        answers = with_terms(
            unpivot_texts(df, questions), "cell", setting.ngram_max, "terms"
        )
        terms = answers.select(
            "question", _merge_group_id(), explode_outer("terms").alias("term")
        )
        terms = terms.filter(col("term").isNotNull())
        return (
            terms
            if setting.ngram_min == 1
            else terms.filter(word_count("term") >= setting.ngram_min)
        )

    estimates = materialise(
        explode_terms(text_cols)
        .groupBy("question", "merge_no")
        .agg(
            call_function(
                "approx_top_k_accumulate", col("term"), lit(max_items_tracked)
            ).alias("sketch")
        )
        .groupBy("question")
        .agg(
            call_function(
                "approx_top_k_combine", col("sketch"), lit(max_items_tracked)
            ).alias("sketch")
        )
        .withColumn(
            "frequent",
            call_function("approx_top_k_estimate", col("sketch"), lit(2 * n_terms)),
        )
        .select("question", inline("frequent").alias("term", "est_count"))
    )
    terms_per_question = Counter(row.question for row in estimates.collect())
    if underfilled_questions := [
        question for question in text_cols if terms_per_question[question] < n_terms
    ]:
        remaining_terms = explode_terms(underfilled_questions).join(
            broadcast(estimates), ["question", "term"], "left_anti"
        )
        estimates = estimates.union(_sample_terms(remaining_terms, n_terms))
    ranked = top_k_per_group(
        estimates, ["question"], [desc("est_count"), "term"], n_terms
    )
    return ranked.select("question", "rank", "term", "est_count")


def text_profile(df: DataFrame, text_cols: Sequence[str]) -> DataFrame:
    """Compute exact text and token counts, and approximate distinct counts and length quantiles, per question."""
    answers = unpivot_texts(df, text_cols, keep=["student_id"])
    tokens = (
        with_placeholders(answers, [(None, question, None) for question in text_cols])
        .select(
            "question",
            "student_id",
            isnotnull("cell").alias("answered"),
            tokenize("cell").alias("words"),
        )
        .select("*", _merge_group_id(), posexplode_outer("words").alias("at", "word"))
    )
    is_text_start = col("answered") & (coalesce("at", lit(0)) == 0)
    bigram = concat("word", lit(" "), get("words", col("at") + 1))
    token_count = when(is_text_start, size("words").cast("bigint"))
    hll_inputs = {
        "est_students": when(is_text_start, col("student_id")),
        "est_words": "word",
        "est_pairs": bigram,
    }
    partial_profiles = tokens.groupBy("question", "merge_no").agg(
        count_if(is_text_start).alias("n_texts"),
        count("word").alias("n_tokens"),
        *[
            hll_sketch_agg(column, HLL_LOG_REGISTERS).alias(name)
            for name, column in hll_inputs.items()
        ],
        kll_sketch_agg_bigint(token_count, KLL_SIZE).alias("lengths"),
    )

    def estimate_quantile(probability: float) -> Column:
        length_sketch = kll_merge_agg_bigint("lengths", KLL_SIZE)
        return when(
            F.sum("n_texts") > 0,
            kll_sketch_get_quantile_bigint(length_sketch, lit(probability)),
        )

    return partial_profiles.groupBy("question").agg(
        F.sum("n_texts").alias("n_texts"),
        F.sum("n_tokens").alias("n_tokens"),
        *[hll_sketch_estimate(hll_union_agg(name)).alias(name) for name in hll_inputs],
        estimate_quantile(0.5).alias("median_tokens"),
        estimate_quantile(0.95).alias("p95_tokens"),
    )
