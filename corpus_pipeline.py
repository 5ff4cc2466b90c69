"""Turn raw documents into packed training sequences: ``python corpus_pipeline.py --data FOLDER --output FOLDER``.

Each stage takes the previous stage's output and the input table directory. All stages process texts of any length
without truncation and return an empty result for empty input. All but the last preserve every document column,
regardless of its name or null values.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length

from formlens.llm.exact_dedup import find_exact_duplicates
from formlens.llm.near_dedup import find_near_duplicates
from formlens.llm.packing import pack_documents
from formlens.llm.repeats import remove_repeats
from formlens.llm.tables import filter_by_verdicts, deduplicate_by_key
from formlens.llm.toxicity import ToxicityModel, is_held_out
from formlens.runtime import new_scratch_path
from formlens.session import build_session


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on the ``labels`` table in ``sf_dir``.

    Null text is treated as empty. Duplicate rows and rows with a null id are scored like any other row.
    """
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").filter(~is_held_out())
    return ToxicityModel.fit(docs, labels).drop_toxic(docs)


def drop_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that differ only in whitespace, keeping the longest and breaking ties by smallest id.

    Null and empty texts are equal. Rows with a null id are dropped, and duplicate ids keep the maximum text value.
    """
    return filter_by_verdicts(docs, find_exact_duplicates(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster, linking documents that share 80% of their five-word shingles.

    The smallest id in each cluster is kept, as is every text that is null or has no words. Rows with a null id are
    dropped, and duplicate ids keep the maximum text value.
    """
    return filter_by_verdicts(docs, find_near_duplicates(docs))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove later occurrences of repeated passages. A document is dropped only if all of its text is removed.

    Null texts become empty, and ``n_chars`` is recomputed. Rows with a null id are dropped, and duplicate ids keep
    the maximum text value.
    """
    should_keep = (col("n_removed") == 0) | (col("n_removed") < col("n_bytes"))
    cleaned = remove_repeats(docs).filter(should_keep).select("doc_id", "text")
    joined = cleaned.join(deduplicate_by_key(docs).drop("text"), "doc_id")
    return joined.withColumn("n_chars", length("text").cast("long")).to(
        docs.schema.toNullable()
    )


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise and pack documents into 1,024-token sequences, returning each piece with its ids and position.

    A null or empty text yields one token. Duplicate rows and rows with a null id are packed like any other row.
    """
    return pack_documents(docs).withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_duplicates),
    ("minhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final result.

    Each result is written to Parquet under its stage name and read back, so executor loss does not recompute earlier
    stages. ``output`` defaults to a new directory in the session's shared scratch space.
    """
    output = output or new_scratch_path(spark)
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output}/{name}")
        docs = spark.read.parquet(f"{output}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate and pack a corpus."
    )
    parser.add_argument(
        "--data",
        required=True,
        help="folder that holds documents.parquet and labels.parquet",
    )
    parser.add_argument(
        "--output", required=True, help="new folder for the result of each stage"
    )
    options = parser.parse_args()
    run(build_session(), options.data, options.output)
