"""Prepare a folder of documents for training: filter, remove duplicates, pack.

Each stage is a function of (spark, docs, tables_dir). It gets the documents
that the stage before it kept and returns those that it keeps, with the same
columns; the last one returns training sequences. ``run`` applies the stages
to the documents table of a folder and writes each result for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from classlens.llm import near_duplicates, packing, passages, quality, toxicity
from classlens.llm.groups import stored
from classlens.llm.queries import LEAST_SCORE, table, tokenizer_file


def good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality model, fitted on the labelled ones among them, doesn't reject."""
    model = quality.fit_quality(quality.labelled_sample(docs, table(spark, tables_dir, "labels"), "quality"))
    return quality.score_quality(docs, model).where(F.col("score") >= LEAST_SCORE).select(docs.columns)


def civil_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose nearest labelled examples aren't toxic."""
    index = toxicity.fit_toxicity(quality.labelled_sample(docs, table(spark, tables_dir, "labels"), "toxic", keep=("doc_id",)))
    return toxicity.score_toxicity(docs, index).where(F.col("score") < LEAST_SCORE).select(docs.columns)


def distinct_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document with the smallest id of each class of near-duplicates; of rows that repeat it, one."""
    table(spark, tables_dir, "documents")
    classes = near_duplicates.near_duplicates(docs).where("doc_id <=> class_id")
    kept = stored(classes.groupBy("doc_id").agg(F.count("*").alias("rows")), "kept-documents").hint("merge")
    found = docs.join(kept, docs["doc_id"].eqNullSafe(kept["doc_id"])).select(*[docs[c] for c in docs.columns], "rows")
    return found.where("rows = 1").drop("rows").unionByName(found.where("rows > 1").drop("rows").dropDuplicates(["doc_id", "text"]))


def documents_without_shared_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents, each without the passages that an earlier one has too."""
    table(spark, tables_dir, "documents")
    shared = stored(passages.repeated_passages(docs), "passages")
    return passages.without_passages(docs, shared).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def training_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token sequences of the documents, in lengths that are powers of two."""
    table(spark, tables_dir, "documents")
    return packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.json"), tokenizer_file("byte_bpe_50k.tiktoken"))


STAGES = [
    ("quality classifier", good_documents),
    ("toxicity", civil_documents),
    ("n-gram Jaccard join", distinct_documents),
    ("substring dedup", documents_without_shared_passages),
    ("packing", training_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages, applied to the documents of the folder."""
    docs = table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
