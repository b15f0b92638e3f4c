"""Named jobs over the `documents`, `labels` and `embeddings` tables of a tables folder.

Each applies one operator with production settings to the whole table. Tokenizer
files lie in the folder that the environment variable TOKENIZER_DIR names, at
the same path on the driver and the executors.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import (
    bytepair, centroids, digests, grading, idstore, linededup, lmscore, neighbours, packing, repeats, simhash, toxicity,
)
from tessera.llm.hashing import is_held_out
from tessera.operators.workdir import fresh_dir
from tessera.sources.tables import read_table

DOCUMENTS = "documents"
LABELS = "labels"
EMBEDDINGS = "embeddings"
END_ID = 2


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def repeats_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document once 100-byte strings that start earlier too are cut out."""
    found = repeats.without_repeats(read_table(spark, tables_dir, DOCUMENTS), length=100)
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def fingerprint_edits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint of every document, and its likeness to those of an edited copy and of the next document."""
    return digests.edit_report(read_table(spark, tables_dir, DOCUMENTS))


def byte_pair_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the bytes they decode to."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    coded = bytepair.decode_documents(bytepair.encode_documents(read_table(spark, tables_dir, DOCUMENTS), ranks), ranks)
    return coded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def quality_grades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected quality grade of every document and the probability that it is well written."""
    docs = read_table(spark, tables_dir, DOCUMENTS)
    return grading.quality_grades(docs, trained_grades(docs, read_table(spark, tables_dir, LABELS)))


def trained_grades(docs: DataFrame, labels: DataFrame) -> grading.GradeModel:
    return grading.train(docs, labels.select("doc_id", grading.combined_grade().alias("grade")), "grade")


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document; `held_out` marks those never used for training."""
    docs = read_table(spark, tables_dir, DOCUMENTS)
    model = toxicity.train(docs, read_table(spark, tables_dir, LABELS))
    return toxicity.toxicity_scores(docs, model).select(
        "doc_id", F.coalesce(is_held_out(), F.lit(False)).alias("held_out"), "score", "predicted")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place of every document, or piece of a longer one, in sequences of 1024 tokens."""
    return packing.packed_documents(read_table(spark, tables_dir, DOCUMENTS), tokenizer_file("byte_bpe_50k.json"), END_ID, 1024)


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash of every document's 4-word shingles and its group of documents linked at up to 4 bits."""
    found = simhash.near_duplicates(read_table(spark, tables_dir, DOCUMENTS), shingle_words=4, max_bits=4)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors by inner product for every twentieth vector."""
    return neighbours.nearest(read_table(spark, tables_dir, EMBEDDINGS), F.col("id") % 20 == 0, k=20)


def stored_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents' token ids to a keyed store, then look every document up in it."""
    docs, path = read_table(spark, tables_dir, DOCUMENTS), fresh_dir(spark, "token-ids")
    idstore.write_store(docs, path, tokenizer_file("word_bpe_49k.json"), END_ID)
    return idstore.read_ids(spark, path, idstore.document_keys(docs)).select(
        F.when(F.col("key") != idstore.NO_ID, F.col("key")).alias("doc_id"), "start", "n_tokens", "ids_crc32")


def pseudo_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Masked pseudo-likelihood of every document under a model of the whole corpus."""
    docs = read_table(spark, tables_dir, DOCUMENTS)
    return lmscore.pseudo_likelihood(docs, lmscore.train(docs))


def shared_lines_dropped(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the lines that ten or more documents share."""
    found = linededup.without_common_lines(read_table(spark, tables_dir, DOCUMENTS), min_docs=10)
    return found.select("doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))


def vector_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vector's cluster among 16, its squared distance, the inertia, and a digest of its centroid."""
    vectors = centroids.whole_vectors(read_table(spark, tables_dir, EMBEDDINGS), size=64, scale=64)
    order = F.sha2(F.concat(F.lit("1:"), F.col("vec_id").cast("string")), 256)
    found = centroids.clusters(vectors, centroids.first_centroids(vectors, 16, order), rounds=3)
    digest = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256)
    return found.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", digest.alias("centroid_sha256"))
