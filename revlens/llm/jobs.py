"""Corpus jobs over stored tables: ``documents``, ``labels``, ``benchmark``.

Each takes the session and the folder that holds ``<table>.parquet``.  Files
of tokenizers come from the folder in ``TOKENIZER_DIR`` unless one is passed.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm import (contamination, exact_copies, language_model, near_duplicates, packing, quality, repeats,
                         token_counts, toxicity)
from revlens.llm.chat import ChatTemplate, format_conversations, learned_text, read_turns
from revlens.llm.manifest import build_manifest, fold, proof_digest, record_digest
from revlens.llm.neighbours import nearest
from revlens.llm.stored import stored

SEQUENCE_TOKENS = 4096
LONG_TEXT_TOKENS = 512
#: What a document's record in the manifest covers, in this order.
RECORD_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def bucket(key: str, of: int):
    """A stable number from 0 to ``of - 1`` for each key."""
    return F.crc32(F.col(key).cast("string")) % of


def token_lengths(spark: SparkSession, source_dir: str, folder: str | None = None) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds 512 tokens."""
    return token_counts.count_tokens(table(spark, source_dir, "documents"),
                                     tokenizer_file("byte_bpe_50k.json", folder), LONG_TEXT_TOKENS)


def document_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each document the one that stays of all with the same text."""
    return exact_copies.find_copies(table(spark, source_dir, "documents"))


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """A toxicity score per document; a fifth of the labels is held out."""
    labels = table(spark, source_dir, "labels").where(bucket("doc_id", 5) != 0)
    docs = table(spark, source_dir, "documents")
    scored = toxicity.score_toxicity(docs, toxicity.learn(docs, labels))
    return scored.select("doc_id", (bucket("doc_id", 5) == 0).alias("held_out"),
                         "score", "predicted", "n_hits")


def packed_documents(spark: SparkSession, source_dir: str, folder: str | None = None) -> DataFrame:
    """Where each piece of each document goes in sequences of 4096 tokens."""
    return pack_texts(table(spark, source_dir, "documents"), folder)


def pack_texts(docs: DataFrame, folder: str | None = None) -> DataFrame:
    # Pieces go by the number of their row: identifiers can be null or repeated.
    numbered = docs.select(F.struct("doc_id", F.monotonically_increasing_id().alias("row")).alias("doc"), "text")
    pieces = packing.token_pieces(numbered, tokenizer_file("word_bpe_49k.json", folder),
                                  SEQUENCE_TOKENS, end_id=1, key="doc")
    pieces = stored(pieces.select("doc.*", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")),
                    "token-pieces")
    placed = packing.pack(pieces, SEQUENCE_TOKENS, ("row", "piece"))
    return pieces.join(placed, ["row", "piece"]).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def benchmark_overlap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words of each document that stand in a 13-word window of the benchmark."""
    found = contamination.find_contamination(table(spark, source_dir, "documents"),
                                             table(spark, source_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        contamination.contaminated().alias("contaminated"), "longest_match")


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """The probability that each document is good; its source is the host and
    the source's part in one language the section."""
    docs = table(spark, source_dir, "documents")
    return quality.score_quality(docs, table(spark, source_dir, "labels"), docs["source"], docs["lang"])


def chat_digests(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Digests of what formatted conversations hold when they are read back."""
    formatted = format_conversations(turns, template)
    back = F.transform(read_turns(F.col("formatted"), template),
                       lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n")))
    loss = learned_text(F.col("segments"), template)
    return formatted.select(
        "conv_id", F.size(back).cast("bigint").alias("n_turns"),
        F.sha2(F.array_join(back, ""), 256).alias("turns_sha256"),
        F.length(loss).cast("bigint").alias("loss_chars"), F.sha2(loss, 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"), "valid")


def text_likelihoods(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each document's log10 probability; a seventh is held out of training."""
    held_out = bucket("doc_id", 7) == 2
    scored = language_model.score_texts(table(spark, source_dir, "documents"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of each document without passages that occurred before."""
    return repeats.remove_repeats(table(spark, source_dir, "documents")).drop("kept")


def near_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their three-word shingles."""
    return near_duplicates.find_near_copies(table(spark, source_dir, "documents"), shingle=3, percent=85)


def manifest_digests(docs: DataFrame) -> DataFrame:
    """Check the digests ``found`` of documents against the manifest of all.

    ``folded_root`` is where the digest found leads with the stored proof; it is
    the root only if the document is unchanged.
    """
    built = build_manifest(docs, record_digest(*[docs[c] for c in RECORD_FIELDS]), "lang", "doc_id",
                           keep=("doc_id", "found"))
    return (built.withColumn("folded_root", fold(F.col("found"), F.col("proof")))
            .select("doc_id", "leaf", "subroot", "root", proof_digest(F.col("proof")).alias("proof_sha256"),
                    "folded_root", (F.col("folded_root") == F.col("root")).alias("verified")))


def vector_neighbours(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten nearest vectors of each hundredth one."""
    found = nearest(table(spark, source_dir, "embeddings"), F.col("vec_id") % 100 == 0, k=10)
    return found.select("query_id", "rank", "vec_id", "score")
