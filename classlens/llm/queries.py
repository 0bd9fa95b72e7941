"""The operators applied to a folder of tables, each as a function of (spark, tables_dir).

The tables are documents (doc_id, text), labels (doc_id, quality, toxic),
pages (page_id, url) and embeddings (vec_id, embedding), one Parquet file or
folder each. Tokenizer files lie in the folder that the environment variable
TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from classlens.llm import (
    bk_trees,
    bpe,
    near_duplicates,
    neighbours,
    packing,
    passages,
    quality,
    repeated_bytes,
    token_alignment,
    toxicity,
    url_rules,
    whitening,
)

PACKAGE_ROOT = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

#: Host, path, verdict: sites that are always wanted, and sections of them that are not.
SITE_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]
#: A document counts as good, or as toxic, from this score on.
LEAST_SCORE = 0.3


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of the folder. Python workers that have no copy of this package take the one that runs here."""
    spark.sparkContext.environment.setdefault("PYTHONPATH", PACKAGE_ROOT)
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def fold(folds: int) -> Column:
    """The part, from 0, that a document falls into when its id's checksum deals all documents into ``folds`` parts."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def judged_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's host and path, and the site rule that allows or blocks it."""
    pages = table(spark, tables_dir, "pages").select("page_id", "url")
    rules = spark.createDataFrame(SITE_RULES, "host string, path string, verdict string")
    return url_rules.judge_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict")


def token_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of all documents, with digests of the ids and of the text they decode to."""
    coded = bpe.encode_and_decode(table(spark, tables_dir, "documents"), tokenizer_file("word_bpe_49k.json"))
    return coded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences, with a checksum of its tokens."""
    docs = table(spark, tables_dir, "documents")
    pieces = packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.json"), tokenizer_file("byte_bpe_50k.tiktoken"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document by its nearest labelled examples; a quarter of the labels is held out."""
    docs, held_out = table(spark, tables_dir, "documents"), fold(4) == 2
    labels = table(spark, tables_dir, "labels").where(~held_out)
    index = toxicity.fit_toxicity(quality.labelled_sample(docs, labels, "toxic", keep=("doc_id",)))
    scored = toxicity.score_toxicity(docs.select("doc_id", "text"), index)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= LEAST_SCORE).cast("int").alias("predicted"), "evidence")


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document by a linear model; a fifth of the labels is held out."""
    docs, held_out = table(spark, tables_dir, "documents"), fold(5) == 0
    labels = table(spark, tables_dir, "labels").where(~held_out)
    model = quality.fit_quality(quality.labelled_sample(docs, labels, "quality"))
    scored = quality.score_quality(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= LEAST_SCORE).cast("int").alias("predicted"))


def vector_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    found = neighbours.nearest_neighbours(table(spark, tables_dir, "embeddings"), "vec_id % 100 = 0")
    return found.select("query_id", "rank", "vec_id", "score")


def texts_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document once all repeated strings of 400 bytes are removed."""
    left = repeated_bytes.without_repeats(table(spark, tables_dir, "documents"))
    return left.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def shared_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages of documents that an earlier document has too, exact or lightly edited."""
    return passages.repeated_passages(table(spark, tables_dir, "documents"))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's class of near-duplicates, and how many others it is linked with."""
    return near_duplicates.near_duplicates(table(spark, tables_dir, "documents"))


def similar_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's fingerprint, and the group of documents whose fingerprints lie close together."""
    return bk_trees.near_duplicate_components(table(spark, tables_dir, "documents"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All vectors on their eight strongest uncorrelated components."""
    found = whitening.whitened_vectors(table(spark, tables_dir, "embeddings"))
    return found.withColumn("deviation", F.col("deviation").cast("bigint"))


def aligned_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two tokenizers line up in every document."""
    docs = table(spark, tables_dir, "documents")
    return token_alignment.align_tokens(docs, *map(tokenizer_file, ("byte_bpe_50k.json", "piece_bpe_32k.model", "byte_bpe_50k.tiktoken")))
