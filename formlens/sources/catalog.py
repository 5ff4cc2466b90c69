"""Locate, validate and read a job's input tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import asdict, dataclass, field
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    assert_true,
    bit_xor,
    col,
    concat_ws,
    count,
    isnull,
    lit,
    xxhash64,
)

from formlens import runtime
from formlens.operators.cleaning import (
    drop_incomplete,
    filter_known_labels,
    require_columns,
)
from formlens.operators.features import Feature, FeatureSet, plain_features
from formlens.operators.ranking import with_global_row_number
from formlens.questionnaire import Questionnaire
from formlens.sources.csv_tables import read_csv
from formlens.sources.export_splits import read_records
from formlens.sources.exports import header_records, parse_exports, parse_records
from formlens.sources.folders import Folder
from formlens.sources.keyed_table import KeyedTable

SCHEMAS = {
    "export_files": "file_id bigint, file_name string, exported_at timestamp, csv_text string",
    "questions": "question string, question_no int, kind string, header_text string",
    "task_options": "option_no int, match_text string, list_no int, is_core boolean",
    "rating_levels": "question string, rating int, caption string",
    "missing_markers": "marker string",
    "nb_models": "model_name string, model_json string, manifest_json string",
    "model_weights": "model_name string, label string, idx int, weight double",
    "model_features": (
        "model_name string, idx int, feature_name string, kind string, question string, term string, "
        "center double, spread double, idf double, left_idx int, right_idx int"
    ),
}

# Schemas of the columns that precede the answer columns in streamable response tables.
FEED_SCHEMAS = {
    "responses": "row_id bigint, student_id bigint, submitted_at timestamp, label string",
    "new_responses": "row_id bigint, form_id bigint, student_id bigint, submitted_at timestamp",
}


@dataclass(frozen=True)
class Inputs:
    """Input table locations. Each table defaults to ``folder/NAME.parquet`` unless overridden in ``paths``.

    A path ending in ``.csv`` (a file, directory or glob pattern) is read as CSV.
    """

    folder: str
    paths: Mapping[str, str] = field(default_factory=dict)
    form: Questionnaire = Questionnaire()


Source = str | Inputs


class Catalog:
    """Provides access to a job's input tables."""

    def __init__(self, spark: SparkSession, data: Source) -> None:
        self.spark = spark
        self.inputs = data if isinstance(data, Inputs) else Inputs(str(data))
        self.form = self.inputs.form

    def path(self, name: str) -> str:
        return self.inputs.paths.get(
            name, f"{self.inputs.folder.rstrip('/')}/{name}.parquet"
        )

    def table(self, name: str) -> DataFrame:
        """Read a job-maintained ``KeyedTable``, or a Parquet table using its declared schema if it has one."""
        keyed_df = (
            KeyedTable.stored_in(Folder(self.spark, self.path(name)))
            if name in self.inputs.paths
            else None
        )
        if keyed_df is not None:
            return keyed_df
        reader = (
            self.spark.read.schema(SCHEMAS[name])
            if name in SCHEMAS
            else self.spark.read
        )
        return reader.parquet(self.path(name))

    def describe(self, *names: str) -> dict[str, object]:
        """Return the questionnaire and a per-table digest of file paths, sizes and mtimes, without reading contents."""

        def compute_digest(name: str) -> Row:
            files_df = (
                self.spark.read.format("binaryFile")
                .option("recursiveFileLookup", True)
                .load(self.path(name))
            )
            return files_df.agg(
                count("*"), bit_xor(xxhash64("path", "length", "modificationTime"))
            ).first()

        digests = runtime.run_concurrently(
            self.spark, [partial(compute_digest, name) for name in names]
        )
        return {"questionnaire": asdict(self.form), **dict(zip(names, digests))}

    def to_score(self, name: str, *, spread: bool = False) -> DataFrame:
        """Read a response table, allowing missing answer columns. Each model validates the columns it requires."""
        df = self._csv_responses(name) if self._is_csv(name) else self.table(name)
        require_columns(df, ["row_id"], name)
        return runtime.spread(df) if spread else df

    def responses(self, name: str = "responses", *, spread: bool = False) -> DataFrame:
        """Read a response table. Set ``spread`` to repartition a small table before expensive per-row work."""
        df = self.to_score(name, spread=spread)
        require_columns(df, self.form.answers, name)
        return df

    def labelled(self, name: str = "responses", *, spread: bool = False) -> DataFrame:
        """Return the responses whose label is a known class."""
        return filter_known_labels(
            self.responses(name, spread=spread), self.form.classes
        )

    def complete(self, name: str = "responses") -> DataFrame:
        """Return the labelled responses with no missing answers."""
        return drop_incomplete(self.labelled(name), self.form.answers)

    def export_lines(self) -> DataFrame:
        """Parse raw export records from the ``export_files`` table or from CSV files of any size."""
        if self._is_csv("export_files"):
            records_df = read_records(self.spark, self.path("export_files"), _file_id())
            return parse_records(records_df, self.headers, self.markers)
        return parse_exports(self.table("export_files"), self.headers, self.markers)

    def export_beginnings(self) -> DataFrame:
        """Return each export's ``file_id`` and a ``csv_text`` containing at least its header row."""
        if not self._is_csv("export_files"):
            return self.table("export_files")
        headers_df = header_records(
            read_records(self.spark, self.path("export_files"), _file_id())
        )
        return headers_df.select("file_id", col("record").alias("csv_text"))

    def stream(self, name: str, files_per_batch: int) -> DataFrame:
        """Read ``responses``, ``new_responses`` or ``export_files`` as a streaming file source."""
        path = self.path(name)
        if Folder(self.spark, path).is_file():
            # File streams require a directory or glob, so convert a single file path to a glob matching only that file.
            path = f"{path[:-1]}[{path[-1]}]"
        reader = self.spark.readStream.option("maxFilesPerTrigger", files_per_batch)
        if name in FEED_SCHEMAS:
            answers_ddl = ", ".join(f"{answer} string" for answer in self.form.answers)
            return reader.schema(f"{FEED_SCHEMAS[name]}, {answers_ddl}").parquet(path)
        if self._is_csv(name):
            return _as_export_files(reader.text(path, wholetext=True))
        return reader.schema(SCHEMAS[name]).parquet(path)

    @cached_property
    def _option_rows(self) -> list[Row]:
        return sorted(self._lookup("task_options"), key=lambda row: row.option_no)

    @property
    def options(self) -> list[str]:
        """The option strings to match in multi-select answers, in feature order."""
        return [row.match_text for row in self._option_rows]

    @property
    def core_options(self) -> list[str]:
        """The subset of options used by the simpler models, in questionnaire order."""
        return [
            row.match_text
            for row in sorted(self._option_rows, key=lambda row: row.list_no)
            if row.is_core
        ]

    @property
    def plain_features(self) -> FeatureSet:
        """Unscaled features for the ratings and all options."""
        return FeatureSet(plain_features(self.form, self.options))

    @property
    def core_features(self) -> tuple[Feature, ...]:
        """Features for the ratings and core options, with options sorted by code point."""
        return plain_features(self.form, sorted(self.core_options))

    @cached_property
    def headers(self) -> dict[str, str]:
        """Mapping from column name to CSV header text, in questionnaire order."""
        rows = sorted(self._lookup("questions"), key=lambda row: row.question_no)
        return {row.question: row.header_text for row in rows}

    @cached_property
    def markers(self) -> list[str]:
        """The CSV values treated as null."""
        return [row.marker for row in self._lookup("missing_markers")]

    def _lookup(self, name: str) -> list[Row]:
        return runtime.collect_bounded(self.table(name), name)

    def _is_csv(self, name: str) -> bool:
        return self.path(name).rstrip("/").endswith(".csv")

    def _csv_responses(self, name: str) -> DataFrame:
        """Read a CSV as is if it has a ``row_id`` column; otherwise parse it as a raw export and assign IDs in file order."""
        csv_df = read_csv(self.spark, self.path(name), self.headers)
        if "row_id" in csv_df.columns:
            return csv_df
        raw_df = read_records(self.spark, self.path(name), col("_metadata.file_path"))
        parsed_df = parse_records(raw_df, self.headers, self.markers)
        error_message = concat_ws(
            " ", lit("Malformed CSV record:"), "defect", "file_id", "record_no"
        )
        records_df = parsed_df.filter(col("record_no") > 0).filter(
            assert_true(isnull("defect"), error_message).isNull()
        )
        numbered_df, _ = with_global_row_number(
            records_df, [col("file_id"), col("record_no")], "row_id"
        )
        responses_df = numbered_df.select("row_id", *self.headers)
        if numbered_df.filter(~col("has_student_column")).isEmpty():
            return responses_df.withColumn(
                "student_id", col("student_id").cast("bigint")
            )
        return responses_df.drop("student_id")


def _file_id() -> Column:
    return xxhash64("_metadata.file_path")


def _as_export_files(text_df: DataFrame) -> DataFrame:
    return text_df.select(
        _file_id().alias("file_id"),
        col("_metadata.file_path").alias("file_name"),
        col("_metadata.file_modification_time").alias("exported_at"),
        col("value").alias("csv_text"),
    )
