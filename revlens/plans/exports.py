"""Jobs over raw CSV export files: land, audit, train straight from exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revlens.plans.training import TrainingOutputs, run_id, train
from revlens.plans.workspace import run_dir, workspace
from revlens.sources import csv_exports as cx
from revlens.sources.csv_splits import parse_folder
from revlens.sources.tables import read_table, replace_table


def exports_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """The raw export files table of ``source_dir``."""
    return read_table(spark, source_dir, "review_exports")


def write_landed(spark: SparkSession, parsed: DataFrame, output_dir: str) -> DataFrame:
    """Write landed rows and the quarantine; return landed rows."""
    replace_table(cx.landed(parsed), f"{output_dir}/landed_reviews")
    replace_table(cx.quarantined(parsed), f"{output_dir}/quarantine")
    return spark.read.parquet(f"{output_dir}/landed_reviews")


def land(spark: SparkSession, exports: DataFrame, output_dir: str) -> DataFrame:
    """Parse once, write landed rows and the quarantine; return landed rows."""
    parsed_path = f"{output_dir}/parsed"
    replace_table(cx.parse_exports(exports), parsed_path)
    return write_landed(spark, spark.read.parquet(parsed_path), output_dir)


def land_review_exports(spark: SparkSession, source_dir: str,
                        output_dir: str | None = None) -> DataFrame:
    """Land every export body of ``<source_dir>/review_exports.parquet``."""
    out = output_dir or run_dir(spark, "landed_exports")
    return land(spark, exports_table(spark, source_dir), out)


def land_export_folder(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Land the raw CSV files found under ``input_dir``; tasks share large files."""
    return write_landed(spark, parse_folder(spark, input_dir, output_dir), output_dir)


def export_load_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per export file: records landed and records quarantined."""
    exports = exports_table(spark, source_dir)
    return cx.load_audit(exports, cx.parse_exports(exports))


def train_from_csv_exports(spark: SparkSession, source_dir: str,
                           model_path: str | None = None,
                           output_dir: str | None = None) -> DataFrame:
    """Land the export files, then prepare, split and train on the records."""
    if model_path and output_dir:
        out = TrainingOutputs.in_folders(model_path, output_dir)
        landing = f"{output_dir.rstrip('/')}/landing"
    else:
        ws = workspace(spark, source_dir, "review_exports")
        run = run_id()
        out = TrainingOutputs.of_run(ws, run)
        landing = f"{ws.runs}/{run}/landing"
    reviews = land(spark, exports_table(spark, source_dir), landing).drop("export_id")
    return train(spark, reviews, out)


def train_from_export_folder(spark: SparkSession, input_dir: str, model_path: str,
                             output_dir: str) -> DataFrame:
    """Train straight from a folder of raw CSV export files."""
    out = TrainingOutputs.in_folders(model_path, output_dir)
    landing = f"{output_dir.rstrip('/')}/landing"
    reviews = land_export_folder(spark, input_dir, landing).drop("export_id")
    return train(spark, reviews, out)
