"""Validate, label and clean landed reviews.

A review is kept when its score is exactly one of "1" to "5" and it has a
product and a time.  A missing text is kept and cleaned to "".  Rows that
fail a rule go to a quarantine with the first rule they break, so prepared
plus rejected rows account for every input row exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.functions.text import (
    VALID_STARS,
    clean_text,
    epoch_seconds_or_null,
    star_label,
    valid_score,
)

REJECT_INVALID_SCORE = "invalid_score"
REJECT_MISSING_PRODUCT = "missing_product"
REJECT_MISSING_TIME = "missing_time"


def reject_reason(score: str = "Score", product: str = "ProductId",
                  time: str = "Time"):
    """The first preparation rule a row breaks, or null when it passes."""
    return (F.when(~valid_score(score), F.lit(REJECT_INVALID_SCORE))
            .when(F.col(product).isNull(), F.lit(REJECT_MISSING_PRODUCT))
            .when(F.col(time).isNull(), F.lit(REJECT_MISSING_TIME)))


def is_prepared(score: str = "Score", product: str = "ProductId",
                time: str = "Time"):
    """The keep rule as a filter predicate (null counts as false in a filter).

    A plain ``IN`` list, unlike its null-safe form, is pushed to the
    Parquet reader.
    """
    return (F.col(score).isin(*VALID_STARS) & F.col(product).isNotNull()
            & F.col(time).isNotNull())


def prepare(reviews: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Landed reviews -> (Id, clean_text, label, ProductId, Time) and ``keep``.

    One output row per kept input row; repeated rows stay repeated.
    """
    return (reviews
            .where(is_prepared())
            .select("Id",
                    clean_text("Text").alias("clean_text"),
                    star_label("Score").alias("label"),
                    "ProductId", "Time", *keep))


def clean_all(reviews: DataFrame) -> DataFrame:
    """(Id, clean_text) for every review, whatever its score or product."""
    return reviews.select("Id", clean_text("Text").alias("clean_text"))


def rejects(reviews: DataFrame) -> DataFrame:
    """The rows ``prepare`` drops, each with the first rule it breaks."""
    return (reviews
            .select("Id", reject_reason().alias("reason"), "Score",
                    "ProductId", "Time")
            .where(F.col("reason").isNotNull()))


def audit(reviews: DataFrame) -> DataFrame:
    """One row counting how many reviews survive each rule, in one scan."""
    kept = F.coalesce(is_prepared(), F.lit(False))
    label = star_label("Score")
    empty = clean_text("Text") == F.lit("")
    return reviews.agg(
        F.count(F.lit(1)).alias("input_rows"),
        F.count_if(valid_score("Score")).alias("valid_score_rows"),
        F.count_if(kept).alias("prepared_rows"),
        F.count_if(kept & empty).alias("empty_text_rows"),
        F.count_if(kept & (label == 0.0)).alias("negatif_rows"),
        F.count_if(kept & (label == 1.0)).alias("neutre_rows"),
        F.count_if(kept & (label == 2.0)).alias("positif_rows"),
    )


def product_summary(prepared: DataFrame) -> DataFrame:
    """Per product: volume, class balance, positive share, active period.

    Partial aggregation runs before the shuffle, so a product holding a
    large share of the rows costs one small partial row per input split.
    """
    seconds = epoch_seconds_or_null("Time")
    return (prepared
            .groupBy("ProductId")
            .agg(F.count(F.lit(1)).alias("reviews"),
                 F.count_if(F.col("label") == 0.0).alias("negatif"),
                 F.count_if(F.col("label") == 1.0).alias("neutre"),
                 F.count_if(F.col("label") == 2.0).alias("positif"),
                 F.min(seconds).alias("first_time"),
                 F.max(seconds).alias("last_time"))
            .select("ProductId", "reviews", "negatif", "neutre", "positif",
                    (F.col("positif") / F.col("reviews")).alias("positive_share"),
                    "first_time", "last_time"))


def monthly_volume(prepared: DataFrame) -> DataFrame:
    """Prepared reviews per UTC calendar month and class."""
    seconds = epoch_seconds_or_null("Time")
    # Day number since the epoch keeps the month in UTC whatever the
    # session time zone is.
    month = F.trunc(F.date_from_unix_date(F.floor(seconds / 86400).cast("int")),
                    "month")
    return (prepared
            .select(month.alias("month"), "label")
            .where(F.col("month").isNotNull())
            .groupBy("month", "label")
            .agg(F.count(F.lit(1)).alias("reviews")))


def cross_listed(reviews: DataFrame) -> DataFrame:
    """Reviews repeated under several products: same user, time and text.

    Such copies carry different Ids, so the Id-based split can put one copy
    in training and another in the test set.  One row per group that spans
    two or more products.  Texts are grouped by their SHA-256, so the shuffles
    carry digests; only the few groups found fetch their text.
    """
    keyed = reviews.where(F.col("UserId").isNotNull() & F.col("Time").isNotNull()
                          & F.col("Text").isNotNull())
    group = ["UserId", "Time", "digest"]
    per_product = (keyed.select("UserId", "Time", F.sha2("Text", 256).alias("digest"), "ProductId", "Id")
                   .distinct().groupBy(*group, "ProductId")
                   .agg(F.count("Id").alias("ids"), F.min("Id").alias("low"), F.max("Id").alias("high")))
    groups = (per_product.groupBy(*group)
              .agg(F.count("ProductId").alias("products"), F.sum("ids").alias("reviews"),
                   F.min("low").alias("first_id"), F.max("high").alias("last_id"))
              .where(F.col("products") >= 2))
    texts = keyed.select(F.col("Id").alias("first_id"), "Text").distinct()
    return groups.join(texts, "first_id").select(
        "UserId", "Time", "Text", "products", "reviews", "first_id", "last_id")


def helpfulness_votes(reviews: DataFrame) -> DataFrame:
    """One row per review with a product: its votes, null if it has none.

    Votes are 1 to 9 digits in both fields.  ``flagged`` marks reviews with more
    helpful votes than votes.
    """
    columns = ["HelpfulnessNumerator", "HelpfulnessDenominator"]
    voted = F.lit(True)
    for c in columns:
        voted = voted & F.coalesce(F.col(c).rlike(r"\A[0-9]{1,9}\z"), F.lit(False))
    helpful, total = (F.when(voted, F.col(c).try_cast("bigint")) for c in columns)
    return (reviews.where(F.col("ProductId").isNotNull()).select("Id", "ProductId", *columns).distinct()
            .select("Id", "ProductId", helpful.alias("helpful"), total.alias("total"))
            .withColumn("flagged", F.coalesce(F.col("helpful") > F.col("total"), F.lit(False))))


def helpfulness(votes: DataFrame) -> DataFrame:
    """Per product: reviews, flagged ones, and the votes of the others."""
    counted = ~F.col("flagged")
    return (votes.groupBy("ProductId")
            .agg(F.count(F.lit(1)).alias("reviews"), F.count_if("flagged").alias("flagged"),
                 F.coalesce(F.sum(F.when(counted, F.col("helpful"))), F.lit(0)).alias("helpful_votes"),
                 F.coalesce(F.sum(F.when(counted, F.col("total"))), F.lit(0)).alias("total_votes"))
            .withColumn("helpful_share", F.when(F.col("total_votes") > 0,
                                                F.col("helpful_votes") / F.col("total_votes"))))
