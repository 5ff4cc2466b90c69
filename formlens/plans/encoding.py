"""Feature encoding jobs for ratings, multi-select options and free text."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    posexplode,
    posexplode_outer,
    row_number,
)

from formlens.functions.answers import selected_options, word_count
from formlens.functions.arrays import constant_array
from formlens.operators.feature_fitting import (
    fit_interaction_features,
    drop_unobserved_options,
    fit_scaling,
    fit_text_features,
)
from formlens.operators.features import (
    FeatureSet,
    plain_features,
    expand_polynomial_terms,
    with_answer_columns,
)
from formlens.operators.sketches import frequent_terms, text_profile
from formlens.operators.splits import FOLDS, NO_FOLD, assign_round_robin_folds
from formlens.operators.vocabulary import (
    TextSetting,
    count_terms,
    coverage,
    rank_terms,
    term_weights,
)
from formlens.questionnaire import option_prefix
from formlens.runtime import run_concurrently, create_small_dataframe, spread
from formlens.sources.catalog import Catalog, Source
from formlens.sources.folders import Folder
from formlens.sources.model_store import (
    build_features_table,
    load_features,
    manifest_json,
    save_features,
)

__all__ = [
    "approx_text_profile",
    "approx_vocabulary",
    "feature_manifest",
    "features_base",
    "features_poly",
    "features_tfidf",
    "features_typed",
    "fold_vocabularies",
    "multiselect_lists",
    "rating_polynomials",
    "scaler_statistics",
    "text_terms",
    "text_vocabulary",
    "tfidf_long_documents",
    "tfidf_weights",
    "vocabulary_coverage",
]


# --- Feature sets ---


def multiselect_lists(spark: SparkSession, data: Source) -> DataFrame:
    """Parse each multi-select answer into an array of the core options it contains, in form order."""
    catalog = Catalog(spark, data)
    option_list_cols = [
        selected_options(question, catalog.core_options).alias(
            f"{option_prefix(question)}list"
        )
        for question in catalog.form.multi_selects
    ]
    return catalog.responses().select("row_id", *option_list_cols)


def features_base(spark: SparkSession, data: Source) -> DataFrame:
    """Encode each response as its imputed ratings followed by a binary indicator for each multi-select option."""
    catalog = Catalog(spark, data)
    return catalog.plain_features.with_array(catalog.responses(), "features").select(
        "row_id", "features"
    )


def features_typed(
    spark: SparkSession, data: Source, output: str | None = None
) -> DataFrame:
    """Save the core features, excluding options unseen in training, and encode the test set without imputation."""
    catalog = Catalog(spark, data)
    features = drop_unobserved_options(catalog.complete(), catalog.core_features)
    save_features(FeatureSet(features), Folder.for_job(spark, output), "typed")
    feature_metadata = constant_array(
        (
            {"feature_name": feature.feature_name, "kind": feature.scale}
            for feature in features
        ),
        "struct<feature_name:string, kind:string>",
    )
    values = array(*[feature.column for feature in features]).cast("array<double>")
    return (
        with_answer_columns(catalog.responses("test_responses"), features)
        .select("row_id", posexplode(values).alias("idx", "value"))
        .withColumn("feature", feature_metadata[col("idx")])
        .select("row_id", "idx", "feature.*", "value")
    )


def scaler_statistics(
    spark: SparkSession, data: Source, output: str | None = None
) -> DataFrame:
    """Fit and save a standard scaler for the plain features; return its parameters and scaled test set statistics."""
    catalog = Catalog(spark, data)
    scaled_features = FeatureSet(
        fit_scaling(catalog.responses(), catalog.plain_features.features)[NO_FOLD]
    )
    save_features(scaled_features, Folder.for_job(spark, output), "scaled")
    test_stats = (
        scaled_features.with_array(catalog.responses("test_responses"), "values")
        .select(posexplode_outer("values").alias("idx", "value"))
        .groupBy("idx")
        .agg(
            avg("value").alias("test_mean"),
            F.min("value").alias("test_min"),
            F.max("value").alias("test_max"),
        )
    )
    return (
        build_features_table(spark, scaled_features, "scaled")
        .select("idx", "center", "spread")
        .join(test_stats, "idx", "left")
    )


def _save_and_encode(
    catalog: Catalog, features: FeatureSet, name: str, output: str | None
) -> DataFrame:
    folder = Folder.for_job(catalog.spark, output)
    save_features(features, folder, name)
    return load_features(catalog, folder.location).long_form(
        catalog.responses("test_responses", spread=True)
    )


def features_poly(
    spark: SparkSession, data: Source, output: str | None = None
) -> DataFrame:
    """Fit and save the scaler, then encode the test set as standardised features and their interaction terms."""
    catalog = Catalog(spark, data)
    features = fit_interaction_features(catalog.responses(), catalog.plain_features)[
        NO_FOLD
    ]
    return _save_and_encode(catalog, features, "poly", output)


def features_tfidf(
    spark: SparkSession, data: Source, output: str | None = None
) -> DataFrame:
    """Fit and save the scaler and vocabularies, then encode the test set as rating, option and TF-IDF features."""
    catalog = Catalog(spark, data)
    features = fit_text_features(
        catalog.responses(spread=True), catalog.plain_features, catalog.form.texts
    )
    return _save_and_encode(catalog, features, "tfidf", output)


def rating_polynomials(
    spark: SparkSession, data: Source, degree: int = 3, interaction_only: bool = False
) -> DataFrame:
    """Expand the test set's standardised ratings into polynomial terms up to ``degree``."""
    catalog = Catalog(spark, data)
    rating_features = FeatureSet(
        fit_scaling(catalog.responses(), plain_features(catalog.form, ()))[NO_FOLD]
    )
    return expand_polynomial_terms(
        catalog.responses("test_responses"),
        rating_features,
        degree,
        interaction_only=interaction_only,
    )


def feature_manifest(
    spark: SparkSession, data: Source, output: str | None = None
) -> DataFrame:
    """Return the index, name and kind of each fitted feature, and write a JSON manifest per feature set."""
    catalog = Catalog(spark, data)
    folder = Folder.for_job(spark, output)
    core_features = catalog.core_features
    base_features = catalog.plain_features
    typed_features, text_features = run_concurrently(
        spark,
        [
            lambda: drop_unobserved_options(catalog.complete(), core_features),
            lambda: fit_text_features(
                catalog.responses(spread=True), base_features, catalog.form.texts
            ).features,
        ],
    )
    rows = []
    for name, features in {"typed": typed_features, "tfidf": text_features}.items():
        folder.write_text(f"{name}.json", manifest_json(features))
        rows += [
            (name, feature.idx, feature.feature_name, feature.scale)
            for feature in features
        ]
    return create_small_dataframe(
        spark, rows, "feature_set string, idx int, feature_name string, kind string"
    )


# --- Terms, vocabularies and TF-IDF weights ---

# Search grid for vocabulary size and maximum n-gram length, and the largest setting in the grid.
VOCABULARY_SIZES = (100, 300, 500, 700)
NGRAM_MAXES = (1, 2)
LARGEST_TEXT_SETTING = TextSetting(max(VOCABULARY_SIZES), max(NGRAM_MAXES))


def text_terms(
    spark: SparkSession, data: Source, ngram_max: int = LARGEST_TEXT_SETTING.ngram_max
) -> DataFrame:
    """Count the n-grams in each free-text answer of each response."""
    catalog = Catalog(spark, data)
    counts = count_terms(
        catalog.responses(spread=True), catalog.form.texts, ngram_max, keep=["row_id"]
    )
    return counts.select(
        "row_id", "question", "term", word_count("term").alias("n_words"), "term_count"
    )


def text_vocabulary(
    spark: SparkSession,
    data: Source,
    output: str | None = None,
    max_features: int = TextSetting.max_features,
) -> DataFrame:
    """Compute each question's most frequent words and their IDF, and write them to the ``vocabulary`` table."""
    catalog = Catalog(spark, data)
    top_terms = rank_terms(
        catalog.responses(spread=True), catalog.form.texts, max_features
    )
    idx = (
        row_number().over(
            Window.partitionBy("fold", "ngram_max", "question").orderBy("term")
        )
        - 1
    )
    vocabulary = top_terms.select(
        "question", "term", idx.alias("idx"), "term_count", "doc_count", "idf"
    )
    return Folder.for_job(spark, output).write_table("vocabulary", vocabulary)


def tfidf_weights(
    spark: SparkSession,
    data: Source,
    max_features: int = LARGEST_TEXT_SETTING.max_features,
    ngram_max: int = LARGEST_TEXT_SETTING.ngram_max,
) -> DataFrame:
    """Fit n-gram vocabularies and return the TF-IDF weight of each vocabulary term in each free-text answer."""
    catalog = Catalog(spark, data)
    setting = TextSetting(max_features, ngram_max)
    return term_weights(
        catalog.responses(spread=True), "row_id", catalog.form.texts, setting
    ).drop("term_count")


def tfidf_long_documents(
    spark: SparkSession, data: Source, max_features: int = TextSetting.max_features
) -> DataFrame:
    """Compute TF-IDF weights for the long, multilingual texts in the ``documents`` table."""
    documents = spread(Catalog(spark, data).table("documents"))
    return term_weights(documents, "doc_id", ["text"], TextSetting(max_features)).drop(
        "question"
    )


def fold_vocabularies(
    spark: SparkSession,
    data: Source,
    max_features: int = LARGEST_TEXT_SETTING.max_features,
) -> DataFrame:
    """Rank terms for each cross-validation fold and n-gram setting in the grid, using only the training folds."""
    catalog = Catalog(spark, data)
    return rank_terms(
        assign_round_robin_folds(catalog.labelled(spread=True)),
        catalog.form.texts,
        max_features,
        NGRAM_MAXES,
        FOLDS,
    )


def vocabulary_coverage(
    spark: SparkSession, data: Source, sizes: Sequence[int] = VOCABULARY_SIZES
) -> DataFrame:
    """Measure each candidate vocabulary's coverage of the test set text."""
    catalog = Catalog(spark, data)
    train_df = catalog.responses(spread=True)
    test_df = catalog.responses("test_responses", spread=True)
    return coverage(train_df, test_df, catalog.form.texts, sizes, NGRAM_MAXES)


def approx_vocabulary(
    spark: SparkSession,
    data: Source,
    max_features: int = LARGEST_TEXT_SETTING.max_features,
    ngram_max: int = LARGEST_TEXT_SETTING.ngram_max,
) -> DataFrame:
    """Estimate each question's most frequent n-grams using sketches instead of exact counts."""
    catalog = Catalog(spark, data)
    return frequent_terms(
        catalog.responses(spread=True),
        catalog.form.texts,
        TextSetting(max_features, ngram_max),
    )


def approx_text_profile(spark: SparkSession, data: Source) -> DataFrame:
    """Estimate vocabulary size, respondent count and answer lengths per question, to size the text features."""
    catalog = Catalog(spark, data)
    return text_profile(catalog.responses(spread=True), catalog.form.texts)
