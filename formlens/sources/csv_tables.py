"""Write and read response tables as CSV with round-trip-safe options."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from formlens.sources.folders import Folder

# Escape quotes by doubling them and disable trimming. Setting lineSep stops Spark from normalising line
# breaks inside fields, and setting charToEscapeQuoteEscaping stops it from treating NUL as an escape character.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
ID_COLUMNS = ("row_id", "student_id")

# Multiline CSV is not splittable (one task reads each file), so cap the file size.
RECORDS_PER_FILE = 500_000

# For the same reason, gzip does not reduce parallelism. Its fastest level gives most of the space savings.
COMPRESSION = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}


def write_csv(
    folder: Folder,
    name: str,
    df: DataFrame,
    headers: Mapping[str, str],
    compress: bool = False,
) -> str:
    """Write ``df`` as CSV, renaming columns according to ``headers``, and return the output path."""
    writer = df.toDF(
        *[headers.get(column, column) for column in df.columns]
    ).write.format("csv")
    if compress:
        writer = writer.options(**COMPRESSION)
    return folder.save(
        name,
        writer.options(
            **CSV_OPTIONS, quoteAll=True, maxRecordsPerFile=RECORDS_PER_FILE
        ),
    )


def read_csv(spark: SparkSession, path: str, headers: Mapping[str, str]) -> DataFrame:
    """Read a table written by ``write_csv``. CSV cannot distinguish empty strings from nulls, so both become null."""
    header_to_column = {header: column for column, header in headers.items()}
    raw_df = spark.read.options(
        **CSV_OPTIONS, multiLine=True, enforceSchema=False, mode="FAILFAST"
    ).csv(path)
    df = raw_df.toDF(
        *[header_to_column.get(header, header) for header in raw_df.columns]
    )
    return df.withColumns(
        {name: col(name).cast("bigint") for name in ID_COLUMNS if name in df.columns}
    )
