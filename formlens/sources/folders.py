"""Manage a job's output folder on any file system that Spark can write to."""

from __future__ import annotations

import csv
import io
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from formlens.errors import InputError
from formlens.runtime import collect_bounded, new_scratch_path, create_small_dataframe

log = logging.getLogger(__name__)

COMMIT_MARKER = "_SUCCESS"


def is_location(model: str) -> bool:
    """Check whether ``model`` is a path, such as ``./out/model``, rather than a model name in a table."""
    return "/" in model


@dataclass(frozen=True)
class Folder:
    """A folder of named outputs: Parquet tables for data, and single CSV or JSON files for reports and models."""

    spark: SparkSession
    path: str

    @classmethod
    def for_job(cls, spark: SparkSession, output_path: str | None) -> Folder:
        """Return the folder at ``output_path``, defaulting to a new one in the session's shared scratch space."""
        return cls(spark, output_path or new_scratch_path(spark))

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, self.location + name)

    @property
    def name(self) -> str:
        return self.path.rstrip("/").rpartition("/")[2]

    @property
    def location(self) -> str:
        """The path with a trailing slash, so that ``is_location`` recognises it."""
        return f"{self.path.rstrip('/')}/"

    def _hadoop(self):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def is_file(self) -> bool:
        fs, path = self._hadoop()
        return fs.isFile(path)

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        fs, path = self._hadoop()
        if not fs.exists(path):
            return []
        return sorted(status.getPath().getName() for status in fs.listStatus(path))

    def has(self, name: str) -> bool:
        """Check whether the output ``name`` has a commit marker."""
        return (self / name / COMMIT_MARKER).is_file()

    def mark_complete(self) -> None:
        """Write the commit marker for a multi-file output, as Spark does for a table."""
        self.write_text(COMMIT_MARKER, "")

    def next_version(self) -> Folder:
        """Return the next version folder, numbered after all existing versions, including uncommitted ones."""
        return (
            self
            / f"{max(map(int, filter(str.isdecimal, self.names())), default=-1) + 1:09d}"
        )

    def newest_version(self) -> Folder | None:
        """Return the latest committed version folder, if any."""
        return next(
            (
                self / name
                for name in reversed(self.names())
                if name.isdecimal() and self.has(name)
            ),
            None,
        )

    def remove(self) -> None:
        """Delete the folder recursively. Use only on folders that the caller created in this run."""
        fs, path = self._hadoop()
        fs.delete(path, True)

    def write_text(self, name: str, text: str) -> None:
        fs, path = (self / name)._hadoop()
        stream = fs.create(path, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_text(self, name: str) -> str:
        fs, path = (self / name)._hadoop()
        if not fs.isFile(path):
            raise FileNotFoundError((self / name).path)
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def save(self, name: str, writer: DataFrameWriter) -> str:
        """Write the output ``name``, overwriting any existing table. Fail if the target contains unrelated files."""
        target = self / name
        unexpected_files = [
            entry
            for entry in target.names()
            if not entry.startswith(("part-", "_", ".")) and "=" not in entry
        ]
        if unexpected_files:
            raise FileExistsError(
                f"{target.path} holds files that are not part of a table: {unexpected_files[:3]}"
            )
        writer.mode("overwrite").option("partitionOverwriteMode", "static").save(
            target.path
        )
        return target.path

    def write_table(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write ``df`` as Parquet and return a DataFrame backed by the written files."""
        path = self.save(name, df.write.format("parquet").partitionBy(*partition_by))
        return self.spark.read.schema(df.schema).parquet(path).select(*df.columns)

    def claim(self, **settings: object) -> None:
        """Record a resumable run's settings, or raise ``InputError`` if it was started with different ones."""
        settings_json = json.dumps(settings, indent=2, sort_keys=True)
        if not self.has("run"):
            (self / "run").write_text("settings.json", settings_json)
            (self / "run").mark_complete()
        elif json.loads((self / "run").read_text("settings.json")) != json.loads(
            settings_json
        ):
            raise InputError(
                f"{self.path} holds a run with other inputs or settings; use a new output folder"
            )

    def stage(
        self,
        name: str,
        build: Callable[[], DataFrame],
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Reuse the table ``name`` if it is already committed; otherwise build and write it."""
        if self.has(name):
            log.info("Reusing %s", (self / name).path)
            return self.spark.read.parquet((self / name).path)
        return self.write_table(name, build(), partition_by)

    def write_report(self, name: str, report_df: DataFrame) -> DataFrame:
        """Write a small result to ``name.csv``, log it, and return it with its lineage truncated."""
        rows = collect_bounded(report_df, f"the report {name}")
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator="\n").writerows([report_df.columns, *rows])
        self.write_text(f"{name}.csv", buffer.getvalue())
        log.info("%s\n%s", name, buffer.getvalue())
        return create_small_dataframe(self.spark, rows, report_df.schema)
