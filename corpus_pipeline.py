"""A corpus pipeline: from raw documents to packed training sequences.

Each stage reads the documents that the one before it has kept, and every stage
but the last returns documents again, in the same columns. The first stage adds
a column that numbers the rows. Stages tell documents apart by it, so ``doc_id``
may be missing or repeated.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from hangar.llm import exact_dedup, jaccard_join, packing, quality, secrets
from hangar.llm.storage import new_folder, settle

# Marks the column that numbers the rows; its name gives way to columns that the documents already have.
NUMBERS_ROWS = "numbers_corpus_rows"


def _row(docs: DataFrame) -> str | None:
    """Name of the column that numbers the rows, if there is one."""
    return next((field.name for field in docs.schema if field.metadata.get(NUMBERS_ROWS)), None)


def _numbered(docs: DataFrame) -> tuple[DataFrame, str]:
    """The documents with a unique number per row, stored so that every reading sees the same, and that column's name."""
    row = _row(docs)
    if row is None:
        row = "corpus_row"
        while row in docs.columns:
            row += "_"
        docs = settle(docs.withColumn(row, F.monotonically_increasing_id().alias(row, metadata={NUMBERS_ROWS: True})), "rows")
    return docs, row


def _by_row(docs: DataFrame, row: str) -> DataFrame:
    """What operators judge: the texts, with the row's number as ``doc_id``."""
    return docs.select(F.col(row).alias("doc_id"), "text")


def _kept(docs: DataFrame, row: str, rows: DataFrame) -> DataFrame:
    """The documents whose number is among ``rows``."""
    return docs.join(rows.select(F.col("row").alias(row)), row, "left_semi").select(docs.columns)


def _grouped(docs: DataFrame, row: str, verdicts: DataFrame, group: str) -> GroupedData:
    """Numbers (``row``) and ids of the documents by the group that ``verdicts`` puts them in."""
    groups = verdicts.select(F.col("doc_id").alias("row"), F.col(group).alias("group"))
    return docs.select(F.col(row).alias("row"), "doc_id").join(groups, "row").groupBy("group")


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the current quality policy rejects."""
    docs, row = _numbered(docs)
    verdicts = quality.apply_policy(quality.ledger(_by_row(docs, row)))
    return _kept(docs, row, verdicts.where("kept").withColumnRenamed("doc_id", "row"))


def distinct_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts: the one with the largest id."""
    docs, row = _numbered(docs)
    groups = _grouped(docs, row, exact_dedup.exact_duplicates(_by_row(docs, row)), "keep_id")
    return _kept(docs, row, groups.agg(F.max_by("row", F.struct("doc_id", "row")).alias("row")))


def distinct_contents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates: the one with the smallest id."""
    docs, row = _numbered(docs)
    groups = _grouped(docs, row, jaccard_join.similar_documents(_by_row(docs, row)), "component_id")
    return _kept(docs, row, groups.agg(F.min_by("row", F.struct(F.col("doc_id").isNull(), "doc_id", "row")).alias("row")))


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts; every document stays."""
    docs, row = _numbered(docs)
    cleaned = secrets.redact_secrets(docs, secrets.fit_model(_by_row(docs, row)))
    return cleaned.select(*(F.length("text").cast("long").alias(c) if c == "n_chars" else c for c in docs.columns))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents' tokens into training sequences."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality rules", good_quality),
    ("exact dedup", distinct_texts),
    ("near-duplicate dedup", distinct_contents),
    ("secret scan", without_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; each result is written to the shared folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = new_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
