"""Feature definitions and response encoding.

A feature list stores all fitted state (scaling, vocabularies, IDF), so encoding is a projection
that works the same way on training data, held-out data and streams.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce
from itertools import combinations, combinations_with_replacement, groupby, starmap
from operator import mul
from typing import NamedTuple

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    concat,
    get,
    inline,
    lit,
    transform,
)

from formlens.functions.answers import NEUTRAL_RATING, contains_option, rating
from formlens.functions.arrays import (
    constant_array,
    take_elements,
    unpack_sparse_vector,
)
from formlens.operators.cleaning import require_columns
from formlens.operators.vocabulary import Vocabulary
from formlens.questionnaire import Questionnaire, option_prefix

# Feature kinds. NUMBER and CATEGORY read a column of an arbitrary table without parsing it.
RATING = "rating"
OPTION = "option"
PRODUCT = "product"
TERM = "term"
NUMBER = "number"
CATEGORY = "category"


class Feature(NamedTuple):
    """A single model input. The fields match the schema of a saved feature list."""

    idx: int
    feature_name: str
    kind: str
    question: str = ""
    term: str = ""
    center: float = 0.0
    spread: float = 1.0
    idf: float = 1.0
    left_idx: int = -1
    right_idx: int = -1

    @property
    def is_categorical(self) -> bool:
        return self.kind in (OPTION, CATEGORY)

    @property
    def scale(self) -> str:
        """The measurement scale, as recorded in manifests."""
        return "categorical" if self.is_categorical else "numerical"

    @property
    def column(self) -> str:
        """The name of the column holding the unscaled value after ``with_answer_columns`` is applied."""
        if self.kind in (NUMBER, CATEGORY):
            return self.question
        return f"_{self.question}_{hashlib.sha256(self.term.encode()).hexdigest()[:12]}"

    @property
    def scaled(self) -> Column:
        """The non-null input value for linear, tree and k-NN models, with any fitted scaling applied."""
        value = col(self.column).cast("double")
        if self.kind == RATING:
            value = coalesce(value, lit(NEUTRAL_RATING))
        if (self.center, self.spread) == (0, 1):
            return value
        # Catalyst treats division as nullable; coalesce avoids a null check wherever the value is used.
        return coalesce((value - lit(self.center)) / lit(self.spread), lit(0.0))


def numbered(features: Iterable[Feature]) -> tuple[Feature, ...]:
    """Reindex the features with consecutive ``idx`` values starting at 0."""
    return tuple(feature._replace(idx=idx) for idx, feature in enumerate(features))


def plain_features(
    questionnaire: Questionnaire, options: Sequence[str]
) -> tuple[Feature, ...]:
    """Build the rating features, followed by a binary feature for each option of each multi-select."""
    rating_features = [
        Feature(0, question, RATING, question) for question in questionnaire.ratings
    ]
    option_features = [
        Feature(0, option_prefix(question) + option, OPTION, question, option)
        for question in questionnaire.multi_selects
        for option in options
    ]
    return numbered(rating_features + option_features)


def with_answer_columns(df: DataFrame, features: Iterable[Feature]) -> DataFrame:
    """Add the parsed ``column`` of each rating and option, reusing existing ones so models share the parsing.

    Questions missing from ``df`` are treated as unanswered.
    """
    existing_cols = set(df.columns)

    def parse_answer(feature: Feature) -> Column:
        if feature.kind == RATING:
            return (
                rating(feature.question)
                if feature.question in existing_cols
                else lit(None).cast("double")
            )
        return (
            contains_option(feature.question, feature.term)
            if feature.question in existing_cols
            else lit(0)
        )

    required = {
        feature.column: feature
        for feature in features
        if feature.kind in (RATING, OPTION)
    }
    parsed_cols = [
        parse_answer(feature).alias(name)
        for name, feature in required.items()
        if name not in existing_cols
    ]
    return df.select("*", *parsed_cols) if parsed_cols else df


def monomials(
    n_values: int, degree: int, *, interaction_only: bool = False
) -> list[tuple[int, ...]]:
    """Return the factor indices of each monomial of degree 1 to ``degree``; ``interaction_only`` excludes powers."""
    combine = combinations if interaction_only else combinations_with_replacement
    return [
        factors
        for size in range(1, degree + 1)
        for factors in combine(range(n_values), size)
    ]


def expand_polynomial_terms(
    df: DataFrame, features: FeatureSet, degree: int, *, interaction_only: bool = False
) -> DataFrame:
    """Return one row per response and polynomial term, with the exponents encoded as digits in ``powers``."""
    n_features = len(features.plain)
    term_specs = [
        {
            "powers": "".join(
                str(factors.count(position)) for position in range(n_features)
            ),
            "factors": factors,
        }
        for factors in monomials(n_features, degree, interaction_only=interaction_only)
    ]
    value = reduce(
        mul,
        [coalesce(get("values", get("factors", i)), lit(1.0)) for i in range(degree)],
    )
    return (
        features.with_array(df, "values")
        .select(
            "row_id",
            "values",
            inline(
                constant_array(term_specs, "struct<powers:string, factors:array<int>>")
            ),
        )
        .select("row_id", "powers", value.alias("value"))
    )


@dataclass(frozen=True)
class FeatureSet:
    """A set of rating, option, product and vocabulary term features.

    A product's right factor is a rating or option. Its left factor may also be an earlier product.
    """

    features: tuple[Feature, ...]

    def __len__(self) -> int:
        return len(self.features)

    @cached_property
    def plain(self) -> list[Feature]:
        return [
            feature for feature in self.features if feature.kind in (RATING, OPTION)
        ]

    @cached_property
    def products(self) -> list[Feature]:
        return [feature for feature in self.features if feature.kind == PRODUCT]

    @cached_property
    def factors(self) -> list[tuple[int, ...]]:
        """The positions in ``plain`` of each product's factors."""
        positions = {
            feature.idx: (position,) for position, feature in enumerate(self.plain)
        }
        for product in self.products:
            positions[product.idx] = (
                positions[product.left_idx] + positions[product.right_idx]
            )
        return [positions[product.idx] for product in self.products]

    @cached_property
    def terms(self) -> dict[str, list[Feature]]:
        """The term features, grouped by text column."""
        by_question = {}
        for feature in self.features:
            if feature.kind == TERM:
                by_question.setdefault(feature.question, []).append(feature)
        return by_question

    def lacking(self, df: DataFrame) -> list[str]:
        """Return the required rating and text columns missing from ``df``. Missing options count as unselected."""
        existing_cols = set(df.columns)
        ratings = [
            feat.question
            for feat in self.plain
            if feat.kind == RATING and feat.column not in existing_cols
        ]
        return [
            question
            for question in (*ratings, *self.terms)
            if question not in existing_cols
        ]

    def parse(self, df: DataFrame) -> DataFrame:
        """Validate that the required columns exist, then apply ``with_answer_columns``."""
        require_columns(df, self.lacking(df))
        return with_answer_columns(df, self.plain)

    def with_array(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add an array column of the rating and option values, followed by the product values."""
        base_values = array(*[feature.scaled for feature in self.plain]).cast(
            "array<double>"
        )
        encoded_df = self.parse(df).select(*df.columns, base_values.alias(output_col))
        if not self.products:
            return encoded_df

        def append_products(values: Column) -> Column:
            def compute_products(
                degree: int, factors: Iterable[tuple[int, ...]]
            ) -> Column:
                index_lists = constant_array(factors, "array<int>")
                return transform(
                    index_lists,
                    lambda idxs: reduce(mul, [values[idxs[i]] for i in range(degree)]),
                )

            return concat(
                values, *starmap(compute_products, groupby(self.factors, len))
            )

        # Bind the array to a lambda variable so it is built once; Catalyst would inline a column into every factor.
        return encoded_df.withColumn(
            output_col, transform(array(output_col), append_products)[0]
        )

    def with_text_vectors(
        self, df: DataFrame
    ) -> tuple[DataFrame, dict[str, list[Feature]]]:
        """Add a TF-IDF vector per text column. Also return a mapping from each new column to its features."""
        vector_features = {}
        for question, features in self.terms.items():
            vocabulary = Vocabulary(
                question, *zip(*[(feature.term, feature.idf) for feature in features])
            )
            df = vocabulary.with_weights(df, f"_tfidf_{question}")
            vector_features[f"_tfidf_{question}"] = features
        return df, vector_features

    def with_sparse(self, df: DataFrame) -> DataFrame:
        """Add sparse ``indices`` and ``values`` arrays covering all non-term features and the terms in each row."""
        encoded_df, vector_features = self.with_text_vectors(
            self.with_array(df, "_dense")
        )
        indices = [
            constant_array(
                (feature.idx for feature in self.plain + self.products), "int"
            )
        ]
        values: list[Column] = [col("_dense")]
        for vector_col, features in vector_features.items():
            positions, weights = unpack_sparse_vector(vector_col)
            indices.append(
                take_elements(
                    constant_array((feature.idx for feature in features), "int"),
                    positions,
                )
            )
            values.append(weights)
        return encoded_df.select(
            *df.columns,
            concat(*indices).alias("indices"),
            concat(*values).alias("values"),
        )

    def long_form(self, df: DataFrame) -> DataFrame:
        """Explode the output of ``with_sparse`` into rows of ``row_id``, ``idx`` and ``value``."""
        entries = inline(arrays_zip("indices", "values")).alias("idx", "value")
        return self.with_sparse(df).select("row_id", entries)

    def with_vector(self, df: DataFrame, output_col: str) -> DataFrame:
        """Assemble all features into one MLlib vector column: ``plain``, then ``products``, then ``terms``."""
        encoded_df, vector_features = self.with_text_vectors(
            self.with_array(df, "_dense")
        )
        encoded_df = encoded_df.withColumn("_dense", array_to_vector(col("_dense")))
        inputs = {"_dense": self.plain + self.products, **vector_features}
        for vector_col, features in inputs.items():
            # Set the vector size in the metadata so VectorAssembler does not run a job to infer it.
            encoded_df = encoded_df.withMetadata(
                vector_col, {"ml_attr": {"num_attrs": len(features)}}
            )
        return (
            VectorAssembler(inputCols=list(inputs), outputCol=output_col)
            .transform(encoded_df)
            .select(*df.columns, output_col)
        )
