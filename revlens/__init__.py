"""revlens: review-text classification and reporting on Apache Spark.

The package prepares product-review tables, builds hashed TF-IDF features,
trains and applies a three-class sentiment model, scores JSON message
streams with restart-safe output, and computes the report tables that the
live and offline dashboards read.  Every step is a DataFrame operation, an
MLlib stage or a Structured Streaming query.

Layout:
    functions/  Column -> Column expressions (cleaning, labels, formats)
    sources/    readers and writers for tables, CSV exports and messages
    operators/  DataFrame -> DataFrame steps (prepare, split, features, ...)
    streaming/  Structured Streaming queries with checkpointed sinks
    plans/      jobs that read a source folder and return result tables
"""

__version__ = "0.1.0"
