"""Vocabulary fitting and TF-IDF vectorisation for text columns."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product

from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct, Normalizer
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    concat_ws,
    count_if,
    desc,
    explode,
    get,
    inline,
    inline_outer,
    lit,
    ln,
    posexplode,
    posexplode_outer,
    sequence,
    sort_array,
    struct,
    try_divide,
    when,
)

from formlens.functions.answers import terms, tokenize, word_count
from formlens.functions.arrays import (
    constant_array,
    take_elements,
    unpack_sparse_vector,
)
from formlens.operators.joins import NARROW_ROW_BYTES, join_lookup
from formlens.operators.ranking import top_k_per_group
from formlens.operators.splits import NO_FOLD
from formlens.runtime import collect_bounded, create_small_dataframe, with_placeholders


@dataclass(frozen=True)
class TextSetting:
    """Maximum vocabulary size and n-gram range for each text column."""

    max_features: int = 300
    ngram_max: int = 1
    ngram_min: int = 1

    def __post_init__(self) -> None:
        if not 1 <= self.ngram_min <= self.ngram_max:
            raise ValueError(f"A term needs from 1 to ngram_max words, not {self}")


@dataclass(frozen=True)
class Vocabulary:
    """The terms selected for one text column and their inverse document frequencies.

    Encoding does one hash lookup per term in the scan stage and requires no shuffle.
    """

    question: str
    terms: tuple[str, ...]
    idf: tuple[float, ...]

    def weigh(self, df: DataFrame, counts_col: str, output_col: str) -> DataFrame:
        """Add ``counts_col`` scaled by IDF and L2-normalised. Text with no vocabulary terms yields a zero vector."""
        scaler = ElementwiseProduct(
            scalingVec=Vectors.dense(self.idf), inputCol=counts_col, outputCol="_scaled"
        )
        return (
            Normalizer(inputCol="_scaled", outputCol=output_col)
            .transform(scaler.transform(df))
            .drop("_scaled")
        )

    def with_weights(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the text column's sparse TF-IDF vector as ``output_col``."""
        counts_df = with_term_counts(df, self.question, self.terms, "_counts")
        return self.weigh(counts_df, "_counts", output_col).drop("_counts")


def with_terms(
    df: DataFrame, text_col: str, ngram_max: int, output_col: str
) -> DataFrame:
    """Add an array of the tokens in ``text_col`` and their n-grams of up to ``ngram_max`` words."""
    tokenised_df = df.withColumn(output_col, tokenize(text_col))
    return (
        tokenised_df
        if ngram_max == 1
        else tokenised_df.withColumn(output_col, terms(output_col, ngram_max))
    )


def _build_count_vectorizer(vocab_terms: Sequence[str]) -> CountVectorizerModel:
    """Build a model like ``CountVectorizerModel.from_vocabulary``, but without its two JVM calls per term."""
    jvm = SparkSession.active()._jvm
    java_terms = jvm.java.util.regex.Pattern.compile("\0").split(
        "\0".join(vocab_terms), -1
    )
    return CountVectorizerModel(
        jvm.org.apache.spark.ml.feature.CountVectorizerModel(java_terms)
    )


def with_term_counts(
    df: DataFrame, text_col: str, vocab_terms: Sequence[str], output_col: str
) -> DataFrame:
    """Add a sparse vector with the count of each of ``vocab_terms`` in ``text_col``."""
    ngram_max = max(term.count(" ") for term in vocab_terms) + 1
    vectorizer = (
        _build_count_vectorizer(vocab_terms)
        .setInputCol("_terms")
        .setOutputCol(output_col)
    )
    return vectorizer.transform(with_terms(df, text_col, ngram_max, "_terms")).drop(
        "_terms"
    )


def unpivot_texts(
    df: DataFrame, text_cols: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to one row per response and text column, with the column name in ``question`` and the text in ``cell``."""
    return df.unpivot(list(keep), list(text_cols), "question", "cell")


def count_terms(
    df: DataFrame, text_cols: Sequence[str], ngram_max: int, keep: Sequence[str] = ()
) -> DataFrame:
    """Return one row per text answer and distinct ``term`` with its ``term_count``, computed without a shuffle."""
    sorted_terms = col("ordered")
    run_starts = col("starts")
    indices = sequence(lit(0), F.size(sorted_terms) - 1)
    run_starts_expr = F.filter(
        indices, lambda i: ~get(sorted_terms, i).eqNullSafe(get(sorted_terms, i - 1))
    )
    run_end = coalesce(get(run_starts, col("run") + 1), F.size(sorted_terms))
    return (
        with_terms(unpivot_texts(df, text_cols, keep), "cell", ngram_max, "terms")
        .withColumn("ordered", sort_array("terms"))
        .withColumn("starts", run_starts_expr)
        # An inner explode would make Catalyst add an empty-array filter that repeats the tokenisation.
        .select("*", posexplode_outer(run_starts).alias("run", "start"))
        .filter(col("start").isNotNull())
        .select(
            *keep,
            "question",
            sorted_terms[col("start")].alias("term"),
            (run_end - col("start")).cast("bigint").alias("term_count"),
        )
    )


def rank_terms(
    df: DataFrame,
    text_cols: Sequence[str],
    vocab_size: int,
    ngram_maxes: Sequence[int] = (1,),
    folds: Sequence[int] = (NO_FOLD,),
    ngram_min: int = 1,
) -> DataFrame:
    """Return the ``vocab_size`` most frequent terms per question, n-gram setting and held-out fold.

    Counts for each fold use only the other folds, and all are computed in a single pass over the text. Ties are
    broken lexicographically, so a smaller vocabulary is a prefix of a larger one. Output columns: fold,
    ngram_max, question, term, rank, term_count, doc_count and the smoothed idf.
    """
    if list(folds) == [NO_FOLD]:
        df = df.withColumn("fold", lit(0))
    train_conditions = [col("fold") != fold for fold in folds]
    train_counts = df.agg(*map(count_if, train_conditions)).first()
    fold_stats = [
        struct(
            lit(fold).alias("fold"),
            lit(n_train).cast("bigint").alias("n"),
            F.sum(when(is_train, col("term_count")).otherwise(0)).alias("term_count"),
            count_if(is_train).alias("doc_count"),
        )
        for fold, n_train, is_train in zip(folds, train_counts, train_conditions)
    ]
    candidates_df = (
        count_terms(df, text_cols, max(ngram_maxes), keep=["fold"])
        .groupBy("question", "term")
        .agg(array(*fold_stats).alias("per_fold"))
        .withColumn("ngram_max", explode(constant_array(ngram_maxes, "int")))
        .filter(word_count("term").between(ngram_min, col("ngram_max")))
        .select("ngram_max", "question", "term", inline_outer("per_fold"))
        .filter(col("doc_count") > 0)
    )
    ranked_df = top_k_per_group(
        candidates_df,
        ["fold", "ngram_max", "question"],
        [desc("term_count"), "term"],
        vocab_size,
    )
    idf = (ln((1 + col("n")) / (1 + col("doc_count"))) + 1).alias("idf")
    return ranked_df.select(
        "fold", "ngram_max", "question", "term", "rank", "term_count", "doc_count", idf
    )


def fit_vocabularies(
    df: DataFrame,
    text_cols: Sequence[str],
    settings: Sequence[TextSetting],
    folds: Sequence[int] = (NO_FOLD,),
) -> dict[tuple[int, TextSetting], list[Vocabulary]]:
    """Fit a vocabulary per held-out fold, setting and text column that has terms. Terms are sorted by code point."""
    max_vocab_size = max(setting.max_features for setting in settings)
    candidate_terms = defaultdict(list)
    for ngram_min in {setting.ngram_min for setting in settings}:
        ngram_maxes = sorted(
            {
                setting.ngram_max
                for setting in settings
                if setting.ngram_min == ngram_min
            }
        )
        ranked_df = rank_terms(
            df, text_cols, max_vocab_size, ngram_maxes, folds, ngram_min
        )
        for fold, ngram_max, question, term, rank, _, _, idf in collect_bounded(
            ranked_df, "the vocabularies"
        ):
            candidate_terms[fold, ngram_min, ngram_max, question].append(
                (term, idf, rank)
            )

    def build_vocabularies(fold: int, setting: TextSetting) -> list[Vocabulary]:
        vocabularies = []
        for question in text_cols:
            ranked_terms = candidate_terms[
                fold, setting.ngram_min, setting.ngram_max, question
            ]
            if top_terms := sorted(
                (term, idf)
                for term, idf, rank in ranked_terms
                if rank <= setting.max_features
            ):
                vocabularies.append(Vocabulary(question, *zip(*top_terms)))
        return vocabularies

    return {
        (fold, setting): build_vocabularies(fold, setting)
        for fold in folds
        for setting in settings
    }


def term_weights(
    df: DataFrame, key: str, text_cols: Sequence[str], setting: TextSetting
) -> DataFrame:
    """Fit vocabularies on ``df`` and return each answer's in-vocabulary terms with ``term_count`` and TF-IDF ``weight``."""
    answer_type = "struct<question:string, terms:array<string>, counts:array<double>, weights:array<double>>"
    answer_structs = []
    for vocab in fit_vocabularies(df, text_cols, [setting])[NO_FOLD, setting]:
        counts_col = f"_counts_{vocab.question}"
        weights_col = f"_weights_{vocab.question}"
        df = vocab.weigh(
            with_term_counts(df, vocab.question, vocab.terms, counts_col),
            counts_col,
            weights_col,
        )
        indices, weights = unpack_sparse_vector(weights_col)
        matched_terms = take_elements(constant_array(vocab.terms, "string"), indices)
        answer_structs.append(
            struct(
                lit(vocab.question),
                matched_terms,
                unpack_sparse_vector(counts_col)[1],
                weights,
            ).cast(answer_type)
        )
    return (
        df.select(key, inline(array(*answer_structs).cast(f"array<{answer_type}>")))
        .select(
            key,
            "question",
            inline(arrays_zip("terms", "counts", "weights")).alias(
                "term", "count", "weight"
            ),
        )
        .select(
            key,
            "question",
            "term",
            col("count").cast("bigint").alias("term_count"),
            "weight",
        )
    )


def coverage(
    train_df: DataFrame,
    held_out_df: DataFrame,
    text_cols: Sequence[str],
    vocab_sizes: Sequence[int],
    ngram_maxes: Sequence[int],
) -> DataFrame:
    """Compute each candidate vocabulary's coverage of held-out term occurrences and count the rows with no matching terms."""
    spark = train_df.sparkSession
    out_of_vocab_rank = max(vocab_sizes) + 1
    term_ranks = defaultdict(lambda: [out_of_vocab_rank] * len(ngram_maxes))
    for row in collect_bounded(
        rank_terms(train_df, text_cols, max(vocab_sizes), ngram_maxes),
        "the vocabularies",
    ):
        term_ranks[f"{row.question}:{row.term}"][
            ngram_maxes.index(row.ngram_max)
        ] = row.rank
    lookup_df = create_small_dataframe(
        spark, term_ranks.items(), "entry string, ranks array<int>"
    )
    lookup_bytes = sum(
        len(join_key.encode()) + 2 * NARROW_ROW_BYTES for join_key in term_ranks
    )

    term_counts_df = count_terms(
        held_out_df, text_cols, max(ngram_maxes), keep=["row_id"]
    )
    term_counts_df = term_counts_df.withColumn(
        "entry", concat_ws(":", "question", "term")
    )
    rank = col("ranks")[col("setting")]
    in_vocab_counts = [
        F.sum(when(rank <= size, col("term_count")).otherwise(0))
        for size in vocab_sizes
    ]
    answer_coverage_df = (
        join_lookup(term_counts_df, lookup_df, "entry", lookup_bytes)
        .select(
            "*",
            posexplode(constant_array(ngram_maxes, "int")).alias(
                "setting", "ngram_max"
            ),
        )
        .filter(word_count("term") <= col("ngram_max"))
        .groupBy("row_id", "question", "ngram_max")
        .agg(
            F.sum("term_count").alias("n_occurrences"),
            array(*in_vocab_counts).alias("known"),
        )
        .select(
            "question",
            "ngram_max",
            inline(arrays_zip(constant_array(vocab_sizes, "int"), "known")).alias(
                "max_features", "n_known"
            ),
            "n_occurrences",
        )
    )
    placeholders = [
        (*group_key, 0, 0) for group_key in product(text_cols, ngram_maxes, vocab_sizes)
    ]
    return (
        with_placeholders(answer_coverage_df, placeholders)
        .groupBy("question", "ngram_max", "max_features")
        .agg(
            F.sum("n_occurrences").alias("n_occurrences"),
            F.sum("n_known").alias("n_known"),
            try_divide(F.sum("n_known"), F.sum("n_occurrences")).alias("coverage"),
            (held_out_df.count() - count_if(col("n_known") > 0)).alias("n_blank_rows"),
        )
    )
