"""Preparation jobs over the landed ``reviews`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.operators import prepare as prep
from revlens.operators import split as sp
from revlens.plans.workspace import run_dir
from revlens.sources.tables import read_table, replace_table


def reviews(spark: SparkSession, source_dir: str) -> DataFrame:
    """The landed reviews."""
    return read_table(spark, source_dir, "reviews")


def prepared(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validated, labelled and cleaned reviews (not persisted)."""
    return prep.prepare(reviews(spark, source_dir))


def clean_review_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every review body in the cleaned form training and scoring share."""
    return prep.clean_all(reviews(spark, source_dir))


def prepare_reviews(spark: SparkSession, source_dir: str,
                    output_path: str | None = None) -> DataFrame:
    """Validate, label and clean reviews; write and return the prepared table."""
    path = output_path or run_dir(spark, "prepared_reviews")
    replace_table(prepared(spark, source_dir), path)
    return spark.read.parquet(path)


def review_rejects(spark: SparkSession, source_dir: str,
                   output_path: str | None = None) -> DataFrame:
    """Write and return the quarantine of rows preparation drops."""
    path = output_path or run_dir(spark, "review_rejects")
    replace_table(prep.rejects(reviews(spark, source_dir)), path)
    return spark.read.parquet(path)


def preparation_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row counting the reviews that survive each preparation rule."""
    return prep.audit(reviews(spark, source_dir))


def split_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Prepared reviews tagged with their split (not persisted)."""
    return sp.tag_split(prepared(spark, source_dir))


def split_prepared_reviews(spark: SparkSession, source_dir: str,
                           output_path: str | None = None) -> DataFrame:
    """Tag the split and persist the table for training and evaluation."""
    path = output_path or run_dir(spark, "split_reviews")
    replace_table(split_table(spark, source_dir), path)
    return spark.read.parquet(path)


def split_sizes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows in each of the three splits, zeros kept."""
    return sp.split_sizes(split_table(spark, source_dir))


def split_label_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows per split and class."""
    return sp.split_label_counts(split_table(spark, source_dir))


def product_review_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per product: volume, class balance and active period."""
    return prep.product_summary(prepared(spark, source_dir))


def monthly_review_volume(spark: SparkSession, source_dir: str) -> DataFrame:
    """Prepared reviews per UTC month and class."""
    return prep.monthly_volume(prepared(spark, source_dir))


def approx_distinct_reviewers_per_product(spark: SparkSession, source_dir: str,
                                          log2_registers: int = 14) -> DataFrame:
    """HyperLogLog estimate of distinct reviewers per product.

    A sketch of few reviewers is small, so rare products cost little.
    """
    rows = reviews(spark, source_dir).where(
        F.col("ProductId").isNotNull() & F.col("UserId").isNotNull())
    return (rows.groupBy("ProductId")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("UserId", F.lit(log2_registers)))
                 .cast("double").alias("reviewers")))


def cross_listed_reviews(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reviews repeated under another product (same user, time and text)."""
    return prep.cross_listed(reviews(spark, source_dir))


def split_leakage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Held-out rows whose cleaned text also occurs in the training split."""
    return sp.split_leakage(split_table(spark, source_dir))


def helpfulness_summary(spark: SparkSession, source_dir: str,
                        flagged_path: str | None = None) -> DataFrame:
    """Helpfulness votes per product; reviews with more helpful votes than
    votes are left out and written to a table for inspection."""
    votes = prep.helpfulness_votes(reviews(spark, source_dir))
    path = flagged_path or run_dir(spark, "flagged_votes")
    replace_table(votes.where("flagged"), path)
    return prep.helpfulness(votes)
