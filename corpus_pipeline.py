"""From raw documents to clean, tokenised training text, one stored stage after another.

Each stage takes what the one before it kept and returns the columns of ``documents``; the last one adds token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventledger.llm.contamination import drop_leaks
from eventledger.llm.near_duplicates import near_duplicates
from eventledger.llm.pieces import encode_texts, model_bytes, model_path
from eventledger.llm.repeated_passages import remove_repeats
from eventledger.llm.repetition import repetition_rules
from eventledger.llm.tables import read, stored

#: Passages of at least so many bytes go when an earlier document holds them: about fifty short words.
PASSAGE_BYTES = 200


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the repetition rules keep."""
    return repetition_rules(docs).where("kept").select(docs.columns)


def near_duplicate_removal(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    dropped = near_duplicates(docs).where("not kept").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def repeated_passage_removal(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the long passages that earlier ones hold; those that are left empty go."""
    cut = remove_repeats(docs, PASSAGE_BYTES, cut_text=True).where("n_removed < n_bytes or n_bytes = 0")
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def benchmark_removal(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return drop_leaks(docs, read(spark, folder, "benchmark"))


def tokenisation(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents with their token ids and digests."""
    return encode_texts(docs, model_bytes(model_path())).drop("decoded")


STAGES = [
    ("quality rules", quality_rules),
    ("near-duplicate removal", near_duplicate_removal),
    ("repeated-passage removal", repeated_passage_removal),
    ("benchmark removal", benchmark_removal),
    ("tokenisation", tokenisation),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Run all stages over the documents in ``folder``, each on the stored result of the one before."""
    docs = read(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
