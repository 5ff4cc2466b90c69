"""Save and load models.

A naive Bayes model is stored as two JSON documents: the parameters and a feature manifest. Feature lists and
linear models use the schemas of the ``model_features`` and ``model_weights`` tables. A random forest is stored as a
feature list and one MLlib model per batch of trees; each save creates a new version under ``forest``, and loading
reads the latest committed version.
"""

from __future__ import annotations

import json
import logging
import math
from collections import defaultdict
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    create_map,
    explode,
    from_json,
    get,
    isnull,
    json_array_length,
    lit,
    transform_values,
    when,
)

from formlens.errors import ModelError
from formlens.operators.features import (
    OPTION,
    PRODUCT,
    RATING,
    TERM,
    Feature,
    FeatureSet,
)
from formlens.operators.forest import ForestModel, TreeBatch
from formlens.operators.linear import INTERCEPT, LinearModel
from formlens.operators.naive_bayes import PRIOR, NaiveBayesModel
from formlens.questionnaire import Questionnaire, option_prefix
from formlens.runtime import collect_bounded, run_concurrently, create_small_dataframe
from formlens.sources.catalog import SCHEMAS, Catalog
from formlens.sources.folders import Folder, is_location

# --- Naive Bayes ---

log = logging.getLogger(__name__)

MODEL_FILE = "model.json"
MANIFEST_FILE = "manifest.json"
MODEL_SCHEMA = (
    "alpha double, classes array<string>, class_priors map<string, double>, "
    "feature_likelihoods map<string, map<string, map<string, double>>>, "
    "numerical_params map<string, map<string, map<string, double>>>"
)
MANIFEST_SCHEMA = (
    "feature_names array<string>, feature_types map<string, string>, best_alpha double"
)
MAX_MODELS = 1_000


def manifest_json(features: Sequence[Feature], **extra: float) -> str:
    """Serialise feature names and types, by index, as a JSON manifest."""
    names = [feature.feature_name for feature in features]
    feature_types = {str(feature.idx): feature.scale for feature in features}
    return json.dumps(
        {"feature_names": names, "feature_types": feature_types, **extra},
        indent=2,
        ensure_ascii=False,
    )


def _serialize_model(model: NaiveBayesModel) -> tuple[str, str]:
    document = {
        "alpha": float(model.alpha),
        "classes": model.classes,
        "class_priors": {label: model.priors[label] for label in model.classes},
        "feature_likelihoods": {
            label: model.likelihoods[label] for label in model.classes
        },
        "numerical_params": {
            label: {
                idx: {"mean": mean, "std": std}
                for idx, (mean, std) in model.normals[label].items()
            }
            for label in model.classes
        },
    }
    manifest = manifest_json(model.features, best_alpha=float(model.alpha))
    return json.dumps(document, indent=2, ensure_ascii=False), manifest


def build_naive_bayes_table(
    spark: SparkSession, model: NaiveBayesModel, name: str
) -> DataFrame:
    """Return the model as a single-row DataFrame with the ``nb_models`` schema."""
    return create_small_dataframe(
        spark, [(name, *_serialize_model(model))], SCHEMAS["nb_models"]
    )


def save_naive_bayes(model: NaiveBayesModel, folder: Folder) -> None:
    """Write the model and manifest JSON files to ``folder``."""
    for name, document in zip((MODEL_FILE, MANIFEST_FILE), _serialize_model(model)):
        folder.write_text(name, document)
    folder.mark_complete()


def _parse_strict_json(json_column: str, schema: str) -> Column:
    """Parse a JSON column into a struct. Return null unless it is exactly one strict JSON object matching ``schema``."""
    strict_options = {
        "allowSingleQuotes": "false",
        "allowNonNumericNumbers": "false",
        "columnNameOfCorruptRecord": "corrupt",
    }
    # from_json stops after the first value. Detect trailing content by wrapping the text in an array and checking its length.
    wrapped_length, padded_length = (
        json_array_length(concat(lit("["), json_column, lit(suffix)))
        for suffix in ("]", ", 0]")
    )
    is_single_value = (wrapped_length == 1) & (padded_length == 2)
    candidates = array(
        from_json(json_column, f"{schema}, corrupt string", strict_options)
    )
    return get(
        F.filter(candidates, lambda value: is_single_value & value["corrupt"].isNull()),
        0,
    )


def parse_model_documents(documents_df: DataFrame) -> DataFrame:
    """Add ``model`` and ``manifest`` struct columns, and a ``reason`` if either fails to parse."""
    reason = when(isnull("model"), "model_json is not a valid model document").when(
        isnull("manifest"), "manifest_json is not a valid manifest document"
    )
    parsed_columns = {
        "model": _parse_strict_json("model_json", MODEL_SCHEMA),
        "manifest": _parse_strict_json("manifest_json", MANIFEST_SCHEMA),
    }
    return documents_df.withColumns(parsed_columns).withColumn("reason", reason)


def flatten_parameters(parsed_df: DataFrame) -> DataFrame:
    """Flatten successfully parsed models to one row per model, class, feature and parameter."""
    models_df = parsed_df.filter(col("reason").isNull()).select(
        "model_name", "manifest.feature_names", "model.*"
    )
    priors = transform_values(
        "class_priors",
        lambda label, prior: create_map(
            lit(str(PRIOR)), create_map(lit("prior"), prior)
        ),
    )
    idx = col("key").try_cast("int")
    return (
        models_df.withColumn(
            "section", explode(array(priors, "numerical_params", "feature_likelihoods"))
        )
        .select("*", explode("section").alias("label", "features"))
        .select("*", explode("features").alias("key", "parameters"))
        .select("*", explode("parameters").alias("parameter", "value"))
        .select(
            "model_name",
            "label",
            idx.alias("idx"),
            "parameter",
            when(idx == PRIOR, "")
            .otherwise(get("feature_names", idx))
            .alias("feature_name"),
            "value",
            "alpha",
        )
    )


def _parse_feature_name(idx: int, name: str, form: Questionnaire) -> Feature:
    if name in form.ratings:
        return Feature(idx, name, RATING, name)
    for question in sorted(
        form.multi_selects, key=lambda question: -len(option_prefix(question))
    ):
        if name.startswith(option_prefix(question)):
            return Feature(
                idx, name, OPTION, question, name.removeprefix(option_prefix(question))
            )
    raise ModelError(
        f"The manifest names a feature that is neither a rating nor an option: {name!r}"
    )


def _build_naive_bayes_model(row: Row, form: Questionnaire) -> NaiveBayesModel:
    if row.reason:
        raise ModelError(
            f"Naive Bayes model {row.model_name!r} is unreadable: {row.reason}"
        )
    model_data = row.model
    if not model_data.class_priors or row.manifest.feature_names is None:
        raise ModelError(
            f"Naive Bayes model {row.model_name!r} lacks its class priors or its feature names"
        )

    def get_params_by_index(section: dict | None, label: str) -> dict:
        return {
            int(idx): parameters
            for idx, parameters in (section or {}).get(label, {}).items()
        }

    normals = {
        label: {
            idx: (normal["mean"], normal["std"])
            for idx, normal in get_params_by_index(
                model_data.numerical_params, label
            ).items()
        }
        for label in model_data.class_priors
    }
    likelihoods = {
        label: get_params_by_index(model_data.feature_likelihoods, label)
        for label in model_data.class_priors
    }
    features = tuple(
        _parse_feature_name(idx, name, form)
        for idx, name in enumerate(row.manifest.feature_names)
    )
    return NaiveBayesModel(
        model_data.alpha, features, model_data.class_priors, normals, likelihoods
    )


def _collect_parsed_models(documents_df: DataFrame) -> list[Row]:
    return collect_bounded(
        parse_model_documents(documents_df).drop("model_json", "manifest_json"),
        "nb_models",
        MAX_MODELS,
    )


def load_naive_bayes(catalog: Catalog, model_ref: str) -> NaiveBayesModel:
    """Load a model by name from the ``nb_models`` table, or from a path written by ``save_naive_bayes``."""
    if is_location(model_ref):
        folder = Folder(catalog.spark, model_ref)
        try:
            row = (
                model_ref,
                folder.read_text(MODEL_FILE),
                folder.read_text(MANIFEST_FILE),
            )
        except FileNotFoundError as exc:
            raise ModelError(f"Naive Bayes model file is missing: {exc}") from exc
        documents_df = create_small_dataframe(
            catalog.spark, [row], SCHEMAS["nb_models"]
        )
    else:
        documents_df = catalog.table("nb_models").filter(col("model_name") == model_ref)
    parsed_rows = _collect_parsed_models(documents_df)
    if not parsed_rows:
        raise ModelError(f"There is no naive Bayes model named {model_ref!r}")
    return _build_naive_bayes_model(parsed_rows[0], catalog.form)


def load_parseable_naive_bayes_models(catalog: Catalog) -> dict[str, NaiveBayesModel]:
    """Load all models in ``nb_models``, skipping unparseable ones. A model that parses but is invalid raises an error."""
    models = {}
    for row in _collect_parsed_models(catalog.table("nb_models")):
        if row.reason:
            log.warning(
                "Leaving out the naive Bayes model %r: %s", row.model_name, row.reason
            )
        else:
            models[row.model_name] = _build_naive_bayes_model(row, catalog.form)
    return models


# --- Linear models ---

FEATURES_TABLE = "model_features"
WEIGHTS_TABLE = "model_weights"


def build_features_table(
    spark: SparkSession, features: FeatureSet, name: str
) -> DataFrame:
    return create_small_dataframe(
        spark,
        [(name, *feature) for feature in features.features],
        SCHEMAS[FEATURES_TABLE],
    )


def build_weights_table(
    spark: SparkSession, model: LinearModel, name: str
) -> DataFrame:
    rows = [
        (name, label, idx, weight)
        for label in model.classes
        for idx, weight in model.weights[label].items()
    ]
    return create_small_dataframe(spark, rows, SCHEMAS[WEIGHTS_TABLE])


def save_features(features: FeatureSet, folder: Folder, name: str) -> None:
    """Save a fitted feature list, including its scaling parameters, vocabularies and IDF weights."""
    folder.write_table(
        f"{FEATURES_TABLE}.parquet",
        build_features_table(folder.spark, features, name).coalesce(1),
    )


def save_linear(model: LinearModel, folder: Folder, name: str) -> None:
    """Save a linear model's feature list and weights to ``folder``."""
    weights_df = build_weights_table(folder.spark, model, name).coalesce(1)
    write_weights = partial(folder.write_table, f"{WEIGHTS_TABLE}.parquet", weights_df)
    run_concurrently(
        folder.spark,
        [partial(save_features, model.features, folder, name), write_weights],
    )
    folder.mark_complete()


def _load_model_rows(
    catalog: Catalog, table: str, model_refs: Sequence[str]
) -> dict[str, list[Row]]:
    """Collect each model's rows from ``table``. Models are referenced by catalog name or by path."""
    rows_by_model = defaultdict(list)
    if names := [model_ref for model_ref in model_refs if not is_location(model_ref)]:
        for row in collect_bounded(
            catalog.table(table).filter(col("model_name").isin(names)), table
        ):
            rows_by_model[row.model_name].append(row)
    for location in filter(is_location, model_refs):
        if Folder(catalog.spark, location).has(f"{table}.parquet"):
            rows_by_model[location] = collect_bounded(
                Catalog(catalog.spark, location).table(table), table
            )
    return rows_by_model


def _build_feature_set(model_ref: str, rows: Sequence[Row]) -> FeatureSet:
    if not rows:
        raise ModelError(f"Model {model_ref!r} has no feature list")
    features = FeatureSet(tuple(sorted(Feature(*row[1:]) for row in rows)))
    if unknown_kinds := {feature.kind for feature in features.features} - {
        RATING,
        OPTION,
        PRODUCT,
        TERM,
    }:
        raise ModelError(
            f"Model {model_ref!r} has features of unknown kinds: {sorted(unknown_kinds)}"
        )
    base_indices = {feature.idx for feature in features.plain}
    known_indices = set(base_indices)
    for product in features.products:
        if (
            product.left_idx not in known_indices
            or product.right_idx not in base_indices
        ):
            raise ModelError(
                f"Model {model_ref!r} has products of features that are not among its ratings and options"
            )
        known_indices.add(product.idx)
    if any(
        len({feature.term for feature in terms}) < len(terms)
        for terms in features.terms.values()
    ):
        raise ModelError(f"Model {model_ref!r} has a term twice in one vocabulary")
    return features


def _build_linear_model(
    model_ref: str, features: FeatureSet, rows: Sequence[Row], classes: Sequence[str]
) -> LinearModel:
    weights = {label: {} for label in classes}
    expected_indices = {INTERCEPT, *(feature.idx for feature in features.features)}
    n_unexpected = 0
    for _, label, idx, weight in rows:
        if label not in weights or idx not in expected_indices:
            n_unexpected += 1
        elif math.isfinite(weight):
            weights[label][idx] = weight
    n_missing = sum(
        len(expected_indices) - len(coefficients) for coefficients in weights.values()
    )
    if n_missing or n_unexpected:
        raise ModelError(
            f"The weights of model {model_ref!r} do not match its {len(features)} features and {len(classes)} classes: "
            f"{n_missing} missing, {n_unexpected} unexpected"
        )
    return LinearModel(features, weights)


def load_features(catalog: Catalog, model_ref: str) -> FeatureSet:
    return _build_feature_set(
        model_ref, _load_model_rows(catalog, FEATURES_TABLE, [model_ref])[model_ref]
    )


def load_weights(catalog: Catalog, model_ref: str, features: FeatureSet) -> LinearModel:
    """Load a weights-only model and validate it against the caller's feature set."""
    return _build_linear_model(
        model_ref,
        features,
        _load_model_rows(catalog, WEIGHTS_TABLE, [model_ref])[model_ref],
        catalog.form.classes,
    )


def load_linear_models(
    catalog: Catalog, model_refs: Sequence[str]
) -> dict[str, LinearModel]:
    """Load models by name or path. Raise ``ModelError`` if a model's weights do not match its feature list."""
    feature_rows, weight_rows = run_concurrently(
        catalog.spark,
        [
            lambda: _load_model_rows(catalog, FEATURES_TABLE, model_refs),
            lambda: _load_model_rows(catalog, WEIGHTS_TABLE, model_refs),
        ],
    )
    return {
        model_ref: _build_linear_model(
            model_ref,
            _build_feature_set(model_ref, feature_rows[model_ref]),
            weight_rows[model_ref],
            catalog.form.classes,
        )
        for model_ref in model_refs
    }


def load_linear(catalog: Catalog, model_ref: str) -> LinearModel:
    return load_linear_models(catalog, [model_ref])[model_ref]


# --- Random forests ---

FOREST_VERSIONS_DIR = "forest"
TREES_TABLE = "trees"
SETTINGS_FILE = "settings.json"


def save_forest(model: ForestModel, folder: Folder) -> None:
    version = (folder / FOREST_VERSIONS_DIR).next_version()
    for batch_no, batch in enumerate(model.batches):
        batch.load().save((version / TREES_TABLE / str(batch_no)).path)
    save_features(model.features, version, "forest")
    node_counts = [batch.n_nodes for batch in model.batches]
    settings = {
        "classes": model.classes,
        "min_split": model.min_split,
        "nodes_per_batch": node_counts,
    }
    settings["is_packed"] = [batch.is_packed for batch in model.batches]
    version.write_text(SETTINGS_FILE, json.dumps(settings))
    version.mark_complete()
    folder.mark_complete()


def load_forest(catalog: Catalog, location: str) -> ForestModel:
    version = (Folder(catalog.spark, location) / FOREST_VERSIONS_DIR).newest_version()
    if version is None:
        raise ModelError(f"There is no forest in {location}")
    settings = json.loads(version.read_text(SETTINGS_FILE))
    if tuple(settings["classes"]) != catalog.form.classes:
        raise ModelError(
            f"The forest in {location} was trained on the classes {settings['classes']}"
        )
    node_counts = settings["nodes_per_batch"]
    batch_specs = enumerate(
        zip(node_counts, settings.get("is_packed", [False] * len(node_counts)))
    )
    batches = [
        TreeBatch((version / TREES_TABLE / str(batch_no)).path, *spec)
        for batch_no, spec in batch_specs
    ]
    return ForestModel(
        load_features(catalog, version.location),
        catalog.form.classes,
        batches,
        settings["min_split"],
    )
