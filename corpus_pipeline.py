"""From raw documents to training sequences, in stages.

Each stage takes (spark, docs, folder of tables) and returns the documents that
it keeps; the last returns where each piece of them goes in the sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revlens.llm import contamination, exact_copies, jobs, near_duplicates, toxicity
from revlens.llm.stored import stored


def drop_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that a model learned from ``labels`` doesn't call toxic."""
    model = toxicity.learn(docs, jobs.table(spark, source_dir, "labels"))
    return toxicity.drop_toxic(docs, model)


def drop_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group with the same text."""
    return exact_copies.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group with nearly the same text: five-word shingles
    that agree to four fifths."""
    return near_duplicates.drop_near_copies(docs, shingle=5, percent=80)


def drop_contaminated(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents of which less than a twentieth is benchmark text."""
    return contamination.drop_contaminated(docs, jobs.table(spark, source_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Where each piece of each document goes in sequences of 4096 tokens."""
    return jobs.pack_texts(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_copies", drop_copies),
    ("near_copies", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over ``documents``; each is written and read again."""
    docs = jobs.table(spark, source_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, source_dir), f"corpus-{name}")
    return docs
