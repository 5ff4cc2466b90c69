"""Fitting feature sets on training data.

Functions that take ``folds`` fit one feature set per held-out fold using only the other folds, which prevents
leakage from validation rows. They still scan the data only once.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, posexplode_outer

from formlens.operators.features import (
    OPTION,
    PRODUCT,
    RATING,
    TERM,
    Feature,
    FeatureSet,
    monomials,
    numbered,
    with_answer_columns,
)
from formlens.operators.moments import Moments, moment_aggregates
from formlens.operators.splits import NO_FOLD
from formlens.operators.vocabulary import TextSetting, Vocabulary, fit_vocabularies
from formlens.runtime import run_concurrently


def fit_scaling(
    df: DataFrame, features: Sequence[Feature], folds: Sequence[int] = (NO_FOLD,)
) -> dict[int, tuple[Feature, ...]]:
    """Fit ``center`` (mean) and ``spread`` (population standard deviation, or 1 if zero) for ratings and options."""
    if list(folds) == [NO_FOLD]:
        df = df.withColumn("fold", lit(0))
    statistics = (
        FeatureSet(tuple(features))
        .with_array(df, "values")
        .select("fold", posexplode_outer("values").alias("place", "value"))
        .groupBy("fold", "place")
        .agg(*moment_aggregates("value"))
        .collect()
    )

    def fit_fold(held_out_fold: int) -> tuple[Feature, ...]:
        moments = defaultdict(Moments)
        for row in sorted(statistics):
            if row.fold != held_out_fold:
                moments[row.place] += Moments.of(row)
        return tuple(
            feature._replace(
                center=moments[index].mean, spread=moments[index].deviation or 1.0
            )
            for index, feature in enumerate(features)
        )

    return {fold: fit_fold(fold) for fold in folds}


def drop_unobserved_options(
    df: DataFrame, features: Sequence[Feature]
) -> tuple[Feature, ...]:
    """Drop option features that are not selected in any row."""
    max_values = (
        with_answer_columns(df, features)
        .agg(*[F.max(feature.column) for feature in features])
        .first()
    )
    return numbered(
        feature
        for feature, selected in zip(features, max_values)
        if feature.kind != OPTION or selected
    )


@dataclass(frozen=True)
class PolynomialConfig:
    """Polynomial expansion up to ``degree``. ``interaction_only`` restricts it to products of distinct features."""

    degree: int = 2
    interaction_only: bool = True

    def __post_init__(self) -> None:
        if self.degree < 1:
            raise ValueError(f"The degree must be at least 1, not {self.degree}")

    def expand(self, scaled_features: Sequence[Feature]) -> FeatureSet:
        """Return the input features followed by their product terms."""
        terms = monomials(
            len(scaled_features), self.degree, interaction_only=self.interaction_only
        )
        term_to_index = {factors: index for index, factors in enumerate(terms)}
        products = []
        for factors in terms[len(scaled_features) :]:
            name = " * ".join(
                scaled_features[factor].feature_name for factor in factors
            )
            products.append(
                Feature(
                    0,
                    name,
                    PRODUCT,
                    left_idx=term_to_index[factors[:-1]],
                    right_idx=factors[-1],
                )
            )
        return FeatureSet(numbered([*scaled_features, *products]))


def fit_interaction_features(
    df: DataFrame,
    base_features: FeatureSet,
    folds: Sequence[int] = (NO_FOLD,),
    polynomial: PolynomialConfig = PolynomialConfig(),
) -> dict[int, FeatureSet]:
    """Standardise all ratings and options, then append their interaction terms (pairwise by default)."""
    return {
        fold: polynomial.expand(scaled)
        for fold, scaled in fit_scaling(df, base_features.features, folds).items()
    }


def build_term_features(vocabularies: Sequence[Vocabulary]) -> tuple[Feature, ...]:
    """Build one feature per term in each vocabulary."""
    return numbered(
        Feature(
            0, f"{vocabulary.question}:{term}", TERM, vocabulary.question, term, idf=idf
        )
        for vocabulary in vocabularies
        for term, idf in zip(vocabulary.terms, vocabulary.idf)
    )


def fit_text_feature_grid(
    df: DataFrame,
    base_features: FeatureSet,
    text_cols: Sequence[str],
    settings: Sequence[TextSetting],
    folds: Sequence[int],
) -> dict[tuple[int, TextSetting], FeatureSet]:
    """Fit a feature set per held-out fold and setting: standardised ratings, unscaled options and per-column terms."""
    ratings, options = (
        [feature for feature in base_features.features if feature.kind == kind]
        for kind in (RATING, OPTION)
    )
    scaled_ratings, vocabularies = run_concurrently(
        df.sparkSession,
        [
            lambda: fit_scaling(df, ratings, folds),
            lambda: fit_vocabularies(df, text_cols, settings, folds),
        ],
    )
    return {
        (fold, setting): FeatureSet(
            numbered(
                [*scaled_ratings[fold], *options, *build_term_features(fold_vocabs)]
            )
        )
        for (fold, setting), fold_vocabs in vocabularies.items()
    }


def fit_text_features(
    df: DataFrame,
    base_features: FeatureSet,
    text_cols: Sequence[str],
    setting: TextSetting = TextSetting(),
) -> FeatureSet:
    """Fit the text feature set for a single setting on all rows."""
    return fit_text_feature_grid(df, base_features, text_cols, [setting], [NO_FOLD])[
        NO_FOLD, setting
    ]
