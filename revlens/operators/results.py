"""Tables the training job publishes: metrics, held-out predictions, replay set."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.functions.text import class_name, int_or_zero, text_prefix
from revlens.operators.model import MODEL_NAME
from revlens.operators.ordinals import assign_order
from revlens.operators.split import split_key


def replay_sort_keys():
    """Held-out rows are numbered by md5("42:" + Id), then by Id."""
    return [split_key("Id"), F.col("Id")]


def numbered_test_rows(split_rows: DataFrame) -> DataFrame:
    """Test rows of a split table with a gap-free ``order`` in replay order."""
    test = split_rows.where(F.col("split") == "test")
    return assign_order(test, replay_sort_keys())


def replay_set(numbered: DataFrame) -> DataFrame:
    """(order, text, label, ProductId, Time) with the full clean text."""
    return numbered.select("order", F.col("clean_text").alias("text"), "label",
                           "ProductId", "Time")


def capped(replay: DataFrame, n: int = 5000) -> DataFrame:
    """The first n numbered rows; a larger n only adds rows."""
    return replay.where(F.col("order") < n)


def holdout_predictions(numbered_scored: DataFrame) -> DataFrame:
    """Numbered, scored test rows in the stored held-out prediction shape."""
    return numbered_scored.select(
        "order",
        text_prefix("clean_text", 100).alias("text"),
        class_name("label").alias("true_label"),
        class_name("prediction").alias("predicted_label"),
        (F.col("label") == F.col("prediction")).alias("correct"),
        "ProductId",
        int_or_zero("Time").alias("timestamp"))


def model_metrics(split_rows: DataFrame, scored_heldout: DataFrame,
                  model_name: str = MODEL_NAME) -> DataFrame:
    """One row: model, validation and test accuracy (4 places), split sizes.

    Sizes come from one conditional aggregate over the split table and
    accuracies from one over the scored validation and test rows; both are
    single-row results joined together.
    """
    sizes = split_rows.agg(*[F.count_if(F.col("split") == s).alias(n) for s, n in
                             (("train", "train_size"), ("validation", "val_size"),
                              ("test", "test_size"))])
    hit = F.col("prediction") == F.col("label")
    hits = scored_heldout.agg(
        F.count_if((F.col("split") == "validation") & hit).alias("_val_hits"),
        F.count_if(F.col("split") == "validation").alias("_val_rows"),
        F.count_if((F.col("split") == "test") & hit).alias("_test_hits"),
        F.count_if(F.col("split") == "test").alias("_test_rows"))
    return sizes.crossJoin(hits).select(
        F.lit(model_name).alias("model"),
        F.round(F.try_divide(F.col("_val_hits"), F.col("_val_rows")).cast("double"), 4)
        .alias("val_accuracy"),
        F.round(F.try_divide(F.col("_test_hits"), F.col("_test_rows")).cast("double"), 4)
        .alias("test_accuracy"),
        "train_size", "val_size", "test_size")
