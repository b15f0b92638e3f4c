"""From raw documents to packed training sequences.

Each stage takes what the one before it kept. All but the last return the
columns of the `documents` table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import grading, packing, repeats, simhash, toxicity
from tessera.llm.queries import DOCUMENTS, END_ID, LABELS, tokenizer_file, trained_grades
from tessera.operators.workdir import stored
from tessera.sources.tables import read_table


def well_written(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are more likely poor than well written."""
    return grading.well_written(docs, trained_grades(docs, read_table(spark, sf_dir, LABELS)))


def not_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that score as toxic."""
    return toxicity.without_toxic(docs, toxicity.train(docs, read_table(spark, sf_dir, LABELS)))


def one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every group of near-duplicates."""
    return simhash.one_of_each(docs, shingle_words=4, max_bits=4)


def repeats_cut(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut out passages that an earlier document, or the same one further left, has too."""
    return repeats.trimmed(docs, length=100).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents with their places in sequences of 1024 tokens."""
    return packing.packed_documents(docs, tokenizer_file("byte_bpe_50k.json"), END_ID, 1024, keep_ids=True)


STAGES = [
    ("quality classifier", well_written),
    ("toxicity", not_toxic),
    ("simhash near-dedup", one_of_near_copies),
    ("suffix-array dedup", repeats_cut),
    ("best-fit packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the `documents` table; each result is written before the next stage reads it."""
    docs = read_table(spark, sf_dir, DOCUMENTS)
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return STAGES[-1][1](spark, docs, sf_dir)
