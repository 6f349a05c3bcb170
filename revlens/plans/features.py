"""Feature tables over the prepared reviews: tokens, buckets, TF-IDF, terms.

The reports share one materialised table of token features per source
(tokens after stop words and their hashed counts), written once under the
workspace like the split table, so the text is cleaned and tokenised once
rather than once per report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.operators import features as fe
from revlens.operators import model as mdl
from revlens.operators import prepare as prep
from revlens.operators import split as sp
from revlens.plans.exports import exports_table
from revlens.plans.preparation import prepared, split_table
from revlens.plans.training import saved_model
from revlens.plans.workspace import build_lock, run_dir, workspace
from revlens.session import path_exists
from revlens.sources import csv_exports as cx
from revlens.sources.tables import replace_table
from revlens.streaming.sinks import batch_ids, read_appended, write_batch


def token_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """(Id, split, label, filtered, terms), built on first use."""
    path = workspace(spark, source_dir).table("token_features")
    with build_lock(path):
        if not path_exists(spark, path + "/_SUCCESS"):
            replace_table(fe.token_features(split_table(spark, source_dir)),
                          path)
    return spark.read.parquet(path)


def tokenize_reviews(spark: SparkSession, source_dir: str) -> DataFrame:
    """Word lists and stop-word-filtered lists of every prepared review."""
    tokenized = fe.tokenize(prepared(spark, source_dir))
    return tokenized.select("Id", "words", "filtered")


def hashed_term_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """(Id, bucket, count) per distinct review Id, from the token feature table."""
    return fe.counts_from_terms(token_features(spark, source_dir))


def idf_weights(spark: SparkSession, source_dir: str) -> DataFrame:
    """IDF of all 10,000 buckets, learned from the training split only."""
    train = token_features(spark, source_dir).where(F.col("split") == "train")
    return fe.idf_from_terms(train)


def tfidf_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """(Id, bucket, weight) of every prepared review."""
    return fe.tfidf_vectors(hashed_term_counts(spark, source_dir),
                            idf_weights(spark, source_dir))


def bucket_collisions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Buckets shared by two or more distinct tokens."""
    return fe.bucket_collisions(token_features(spark, source_dir))


def term_sentiment_weights(spark: SparkSession, source_dir: str) -> DataFrame:
    """How strongly each token pushes the saved classifier towards each class.

    Tokens that share a bucket have equal weights.  The weights have one row
    per bucket, a size fixed by the feature width, so they are broadcast.
    """
    effects = mdl.bucket_effects(saved_model(spark, source_dir))
    tokens = fe.token_occurrences(token_features(spark, source_dir))
    return (tokens.join(F.broadcast(effects), "bucket")
            .select("token", "bucket", "occurrences", "w_negatif", "w_neutre", "w_positif"))


def top_terms_per_class(spark: SparkSession, source_dir: str, k: int = 20) -> DataFrame:
    """The k tokens in most rows of each class, ranked."""
    return fe.top_terms(token_features(spark, source_dir), k)


def approx_distinct_terms_per_class(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated vocabulary size of each class."""
    return fe.approx_distinct_terms(token_features(spark, source_dir))


def approx_review_length_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row count and approximate p50 / p90 / p99 token length per class."""
    return fe.approx_length_quantiles(token_features(spark, source_dir))


def product_complaint_terms(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """The words that set a product's negative reviews apart from those of others."""
    negative = prepared(spark, source_dir).where("label = 0").select("Id", "ProductId", "clean_text").distinct()
    return fe.complaint_terms(fe.tokenize(negative), k)


def export_idf_weights(spark: SparkSession, source_dir: str, counts: str | None = None) -> DataFrame:
    """IDF of all buckets over the training rows of all export files.

    ``counts`` keeps the document frequencies of each file.  Files whose counts are
    there are not read again, so a retrain counts only new text.
    """
    counts = counts or run_dir(spark, "term_frequencies")
    schema = "export_id bigint, bucket int, doc_freq bigint"
    exports = exports_table(spark, source_dir)
    known = read_appended(spark, counts, schema=schema).select("export_id").distinct()
    new = exports.join(known, "export_id", "left_anti")
    if not new.isEmpty():
        rows = sp.tag_split(prep.prepare(cx.landed(cx.parse_exports(new)), keep=("export_id",)))
        found = fe.file_frequencies(rows.where("split = 'train'").select("export_id", "clean_text"), "export_id")
        # A file without training rows is done too.
        done = new.select("export_id", F.lit(-1).alias("bucket"), F.lit(0).cast("bigint").alias("doc_freq"))
        write_batch(found.unionByName(done), counts, max(batch_ids(spark, counts), default=-1) + 1)
    return fe.idf_from_frequencies(read_appended(spark, counts, schema=schema))
