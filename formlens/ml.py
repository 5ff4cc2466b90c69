"""``pyspark.ml`` pipeline stages for the library's feature sets and classifiers.

They let any MLlib classifier train on responses, and ``operators.validation`` compare all models on the same folds.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import asdict

from pyspark.ml import Estimator, Model
from pyspark.ml.evaluation import Evaluator
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasFeaturesCol, HasLabelCol, HasPredictionCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from formlens.functions.answers import mllib_label
from formlens.operators.feature_fitting import (
    PolynomialConfig,
    fit_interaction_features,
    fit_text_features,
)
from formlens.operators.features import Feature, FeatureSet, plain_features
from formlens.operators.metrics import macro_metrics
from formlens.operators.neighbours import (
    find_integer_vector_neighbours,
    predict_by_majority_vote,
)
from formlens.operators.scoring import Classifier, predict
from formlens.operators.splits import NO_FOLD
from formlens.operators.vocabulary import TextSetting
from formlens.questionnaire import Questionnaire

LABEL_INDEX = "label_index"


class ResponseEncoder(
    Estimator, HasFeaturesCol, DefaultParamsReadable, DefaultParamsWritable
):
    """Fits a feature set's scaling parameters and vocabularies on raw responses."""

    featureSet = Param(
        Params._dummy(),
        "featureSet",
        "'plain', 'interactions' or 'text'",
        TypeConverters.toString,
    )
    questionnaire = Param(
        Params._dummy(),
        "questionnaire",
        "a Questionnaire as JSON",
        TypeConverters.toString,
    )
    options = Param(
        Params._dummy(),
        "options",
        "the multi-select match strings",
        TypeConverters.toListString,
    )
    maxFeatures = Param(
        Params._dummy(), "maxFeatures", "terms kept per text", TypeConverters.toInt
    )
    ngramMax = Param(
        Params._dummy(), "ngramMax", "most words in a term", TypeConverters.toInt
    )
    ngramMin = Param(
        Params._dummy(), "ngramMin", "fewest words in a term", TypeConverters.toInt
    )
    degree = Param(
        Params._dummy(), "degree", "most factors in a product", TypeConverters.toInt
    )
    interactionOnly = Param(
        Params._dummy(),
        "interactionOnly",
        "whether factors differ",
        TypeConverters.toBoolean,
    )

    def __init__(self, form: Questionnaire = Questionnaire(), **params: object) -> None:
        super().__init__()
        self._setDefault(
            featureSet="text",
            options=[],
            maxFeatures=TextSetting.max_features,
            ngramMax=TextSetting.ngram_max,
            ngramMin=TextSetting.ngram_min,
            degree=PolynomialConfig.degree,
            interactionOnly=PolynomialConfig.interaction_only,
        )
        self._set(questionnaire=json.dumps(asdict(form)), **params)

    def _fit(self, dataset: DataFrame) -> ResponseEncoderModel:
        form = Questionnaire.from_json(self.getOrDefault(self.questionnaire))
        features = FeatureSet(plain_features(form, self.getOrDefault(self.options)))
        kind = self.getOrDefault(self.featureSet)
        if kind == "interactions":
            polynomial = PolynomialConfig(
                *map(self.getOrDefault, (self.degree, self.interactionOnly))
            )
            features = fit_interaction_features(
                dataset, features, polynomial=polynomial
            )[NO_FOLD]
        elif kind == "text":
            setting = TextSetting(
                *map(
                    self.getOrDefault, (self.maxFeatures, self.ngramMax, self.ngramMin)
                )
            )
            features = fit_text_features(dataset, features, form.texts, setting)
        elif kind != "plain":
            raise ValueError(f"featureSet must be {self.featureSet.doc}, not {kind!r}")
        return ResponseEncoderModel(
            featureList=json.dumps(features.features),
            classes=form.classes,
            featuresCol=self.getFeaturesCol(),
        )


class ResponseEncoderModel(
    Model, HasFeaturesCol, DefaultParamsReadable, DefaultParamsWritable
):
    """Adds the feature vector, and ``label_index`` if the responses are labelled."""

    featureList = Param(
        Params._dummy(),
        "featureList",
        "the fitted features as JSON",
        TypeConverters.toString,
    )
    classes = Param(
        Params._dummy(), "classes", "the classes by index", TypeConverters.toListString
    )

    def __init__(self, **params: object) -> None:
        super().__init__()
        self._set(**params)

    @property
    def features(self) -> FeatureSet:
        """The fitted features, in vector index order."""
        return FeatureSet(
            tuple(
                Feature(*fields)
                for fields in json.loads(self.getOrDefault(self.featureList))
            )
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        encoded = self.features.with_vector(dataset, self.getFeaturesCol())
        if "label" not in dataset.columns:
            return encoded
        return encoded.select(
            "*", mllib_label("label", self.getOrDefault(self.classes), LABEL_INDEX)
        )


class ClassifierEstimator(Estimator):
    """Wraps a function that trains one of the library's classifiers on labelled responses."""

    def __init__(self, train_fn: Callable[[DataFrame], Classifier]) -> None:
        super().__init__()
        self._learn = train_fn

    def _fit(self, dataset: DataFrame) -> ClassifierModel:
        return ClassifierModel(self._learn(dataset))


class ClassifierModel(Model):
    """Applies ``classifier`` to add the ``classes``, ``scores`` and ``prediction`` columns."""

    def __init__(self, classifier: Classifier) -> None:
        super().__init__()
        self.classifier = classifier

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return predict(dataset, self.classifier)


class KNNClassifier(Estimator):
    """Exact k-nearest neighbours classifier over unscaled ratings and options."""

    def __init__(self, features: FeatureSet, k: int) -> None:
        super().__init__()
        self._features, self._k = features, k

    def _fit(self, dataset: DataFrame) -> NeighbourVoteModel:
        return NeighbourVoteModel(self._features, self._k, dataset)


class NeighbourVoteModel(Model):
    """Adds the ``neighbours`` and ``prediction`` columns. The model holds its training data as a DataFrame."""

    def __init__(self, features: FeatureSet, k: int, train_df: DataFrame) -> None:
        super().__init__()
        self._features = features
        self._k = k
        self._training = train_df

    def _transform(self, dataset: DataFrame) -> DataFrame:
        queries, candidates = (
            self._features.with_array(df, "vector") for df in (dataset, self._training)
        )
        predictions = predict_by_majority_vote(
            find_integer_vector_neighbours(
                queries, candidates, self._k, len(self._features)
            )
        )
        return predictions.select(*dataset.columns, "neighbours", "prediction")


class MacroAverageEvaluator(
    Evaluator,
    HasLabelCol,
    HasPredictionCol,
    DefaultParamsReadable,
    DefaultParamsWritable,
):
    """Macro-averages a metric over the observed classes. MLlib's built-in evaluator weights them by support."""

    metricName = Param(
        Params._dummy(),
        "metricName",
        "'f1', 'precision' or 'recall'",
        TypeConverters.toString,
    )
    numClasses = Param(
        Params._dummy(), "numClasses", "the number of classes", TypeConverters.toInt
    )

    def __init__(self, **params: object) -> None:
        super().__init__()
        self._setDefault(
            metricName="f1", numClasses=len(Questionnaire.classes), labelCol=LABEL_INDEX
        )
        self._set(**params)

    def _evaluate(self, dataset: DataFrame) -> float:
        columns = {"label": self.getLabelCol(), "prediction": self.getPredictionCol()}
        predictions = dataset.select(
            *[
                col(column).cast("int").cast("string").alias(alias)
                for alias, column in columns.items()
            ]
        )
        classes = [str(index) for index in range(self.getOrDefault(self.numClasses))]
        return macro_metrics(predictions, classes).first()[
            self.getOrDefault(self.metricName)
        ]
