"""The sentiment classifier: fit, save, load, score and evaluate.

The fitted pipeline holds every step from raw text to class: a
``SQLTransformer`` that cleans the text, the tokenizer, the stop-word
remover, feature hashing, IDF and a multinomial logistic regression.  The
scorer therefore cannot drift from training, and the same model object
scores batches and streams.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.functions.text import CLASS_NAMES, clean_text_sql
from revlens.session import assert_replaceable
from revlens.operators.features import (
    NUM_FEATURES,
    hashing_stage,
    stop_words_stage,
    tokenizer_stage,
)

MODEL_NAME = "LogisticRegression"
# The model's input column and its internal columns carry a prefix so they
# never collide with the caller's columns.
TEXT_COL = "rv_text"


def _stages(num_features: int, max_iter: int, stop_words: list[str] | None):
    cleaner = SQLTransformer(statement=(
        f"SELECT *, {clean_text_sql(TEXT_COL)} AS rv_clean FROM __THIS__"))
    tokens = [tokenizer_stage("rv_clean", "rv_words"),
              stop_words_stage("rv_words", "rv_filtered", stop_words),
              hashing_stage("rv_filtered", "rv_tf", num_features)]
    idf = IDF(inputCol="rv_tf", outputCol="rv_features", minDocFreq=0)
    lr = LogisticRegression(featuresCol="rv_features", labelCol="label",
                            rawPredictionCol="rv_raw", probabilityCol="rv_probability",
                            predictionCol="prediction",
                            maxIter=max_iter, regParam=0.0, elasticNetParam=0.0,
                            fitIntercept=True, standardization=True, tol=1e-6,
                            family="multinomial")
    return cleaner, tokens, idf, lr


def build_pipeline(num_features: int = NUM_FEATURES, max_iter: int = 10,
                   stop_words: list[str] | None = None) -> Pipeline:
    """Clean -> tokenize -> stop words -> hash -> IDF -> logistic regression.

    The model reads raw or clean text from the ``rv_text`` column and a
    class code from ``label``; no regularisation, intercept and
    standardisation on, three classes.  It adds ``prediction``.
    """
    cleaner, tokens, idf, lr = _stages(num_features, max_iter, stop_words)
    return Pipeline(stages=[cleaner, *tokens, idf, lr])


def check_classes(train: DataFrame, n_classes: int = len(CLASS_NAMES)) -> None:
    """Fail early when a class code is missing from the training rows.

    Reads one aggregate row; ``fit`` runs it on the persisted term
    vectors, so it costs no extra pass over the text.
    """
    seen = train.agg(*[F.max(F.col("label") == float(c)).alias(f"c{c}")
                       for c in range(n_classes)]).first()
    missing = [c for c in range(n_classes) if not seen[f"c{c}"]]
    if missing:
        raise ValueError(f"training rows lack class codes {missing}")


def fit(train: DataFrame, num_features: int = NUM_FEATURES, max_iter: int = 10,
        stop_words: list[str] | None = None) -> PipelineModel:
    """Fit on rows with ``clean_text`` and ``label``; returns the full pipeline."""
    return fit_each(train, [0.0], num_features, max_iter, stop_words)[0]


def fit_each(train: DataFrame, strengths: list[float], num_features: int = NUM_FEATURES,
             max_iter: int = 10, stop_words: list[str] | None = None) -> list[PipelineModel]:
    """Fit one pipeline per regularisation strength on the same features.

    The penalty is ``strength / 2`` times the sum of squared weights of the
    standardised features.  Training text is already clean, so the stateless
    token stages run once on it and their output is persisted for the IDF pass;
    the weighted vectors are then persisted for the passes of all regressions.
    The returned models have the cleaner in front, so they score raw text
    exactly as they were trained.
    """
    cleaner, tokens, idf, lr = _stages(num_features, max_iter, stop_words)
    rows = train.select(F.col("clean_text").alias("rv_clean"), "label")
    tf = PipelineModel(stages=tokens).transform(rows).select("rv_tf", "label")
    tf = tf.persist(StorageLevel.MEMORY_AND_DISK)
    features = None
    try:
        check_classes(tf)  # the first pass also fills the cache
        idf_model = idf.fit(tf)
        # Keep one cached copy at a time: the weighted vectors replace the
        # counts, and the regression reuses them instead of caching its own.
        features = idf_model.transform(tf).select("rv_features", "label")
        features = features.persist(StorageLevel.MEMORY_AND_DISK)
        features.count()
        tf.unpersist()
        fitted = [lr.fit(features, {lr.regParam: strength}) for strength in strengths]
    finally:
        tf.unpersist()
        if features is not None:
            features.unpersist()
    return [PipelineModel(stages=[cleaner, *tokens, idf_model, lr_model]) for lr_model in fitted]


def save(model: PipelineModel, path: str) -> None:
    """Save the fitted pipeline, replacing any earlier saved model at ``path``."""
    from pyspark.sql import SparkSession
    assert_replaceable(SparkSession.getActiveSession(), path, "metadata")
    model.write().overwrite().save(path)


_LOADED: dict[tuple[str, int], PipelineModel] = {}


def _saved_at(path: str) -> int:
    """Modification time of a saved model's metadata (changes when replaced)."""
    from pyspark.sql import SparkSession
    sc = SparkSession.getActiveSession().sparkContext
    meta = sc._jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/metadata")
    fs = meta.getFileSystem(sc._jsc.hadoopConfiguration())
    return int(fs.getFileStatus(meta).getModificationTime())


def load(path: str) -> PipelineModel:
    """Load a saved pipeline once per process and saved version.

    Reading the stage metadata costs seconds, and batch jobs and streams
    load the same model repeatedly; a replaced model has a new metadata
    time and is read again.
    """
    key = (path, _saved_at(path))
    if key not in _LOADED:
        for old in [k for k in _LOADED if k[0] == path] + list(_LOADED)[:-3]:
            _LOADED.pop(old, None)
        _LOADED[key] = PipelineModel.load(path)
    return _LOADED[key]


def _staged(model: PipelineModel, rows: DataFrame, text_col: str, keep: list[str],
            text_is_clean: bool) -> DataFrame:
    """Run the model on ``text_col``; clean text may skip the cleaning stage.

    Cleaning is idempotent, so starting after it gives the same result for
    text that is already clean and saves a regular-expression pass.
    """
    if text_is_clean:
        staged = rows.select(*keep, F.col(text_col).alias("rv_clean"))
        return PipelineModel(stages=model.stages[1:]).transform(staged)
    staged = rows.select(*keep, F.col(text_col).alias(TEXT_COL))
    return model.transform(staged)


def score(model: PipelineModel, rows: DataFrame, text_col: str = "clean_text",
          keep: list[str] | None = None, text_is_clean: bool | None = None) -> DataFrame:
    """Adds p_negatif, p_neutre, p_positif and prediction to ``keep`` columns.

    The prediction is the most probable class, ties to the lower code.
    ``text_is_clean`` defaults to true for a ``clean_text`` column.
    """
    keep = [c for c in (keep or rows.columns) if c not in (TEXT_COL, "rv_clean")]
    clean = text_col == "clean_text" if text_is_clean is None else text_is_clean
    scored = _staged(model, rows, text_col, keep, clean)
    p = vector_to_array("rv_probability")
    return scored.select(*keep,
                         p[0].alias("p_negatif"), p[1].alias("p_neutre"),
                         p[2].alias("p_positif"), F.col("prediction"))


def predict(model: PipelineModel, rows: DataFrame, text_col: str = "text",
            keep: list[str] | None = None, text_is_clean: bool | None = None) -> DataFrame:
    """Adds only ``prediction`` (a class code double) to ``keep`` columns.

    ``text_is_clean`` defaults to true for a ``clean_text`` column.
    """
    keep = [c for c in (keep or rows.columns) if c not in (TEXT_COL, "rv_clean")]
    clean = text_col == "clean_text" if text_is_clean is None else text_is_clean
    return _staged(model, rows, text_col, keep, clean).select(*keep, "prediction")


def accuracies(models: list[PipelineModel], rows: DataFrame) -> list[float | None]:
    """The share of rows that each model classifies right, in one pass.

    The models come from one ``fit_each``, so they share all stages but the
    last.  ``rows`` has ``clean_text`` and ``label``; without rows the result
    is None for each.
    """
    scored = PipelineModel(stages=models[0].stages[1:-1]).transform(
        rows.select(F.col("clean_text").alias("rv_clean"), "label"))
    for k, model in enumerate(models):
        lr = model.stages[-1]
        scored = lr.transform(scored, {lr.predictionCol: f"rv_class_{k}", lr.rawPredictionCol: "",
                                       lr.probabilityCol: ""})
    return list(scored.agg(*[F.avg((F.col(f"rv_class_{k}") == F.col("label")).cast("int"))
                             for k in range(len(models))]).first())


def split_accuracy(scored: DataFrame) -> DataFrame:
    """Per split: rows, correct predictions and accuracy."""
    return (scored.groupBy("split")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if(F.col("prediction") == F.col("label")).alias("correct"))
            .select("split", "rows", "correct",
                    (F.col("correct") / F.col("rows")).alias("accuracy")))


def coefficients(model: PipelineModel) -> DataFrame:
    """One row per class: code, name, intercept and the feature weights.

    The matrix is the fitted model itself (classes x feature width), a size
    fixed by the parameters, not by the data.
    """
    from pyspark.sql import SparkSession
    lr = model.stages[-1]
    matrix = lr.coefficientMatrix.toArray()
    intercepts = lr.interceptVector.toArray()
    spark = SparkSession.getActiveSession()
    rows = [(float(c), CLASS_NAMES.get(c, "unknown"), float(intercepts[c]),
             [float(x) for x in matrix[c]]) for c in range(matrix.shape[0])]
    return spark.createDataFrame(
        rows, "label double, class string, intercept double, weights array<double>")


def bucket_effects(model: PipelineModel) -> DataFrame:
    """(bucket, w_negatif, w_neutre, w_positif) for every feature bucket.

    What one occurrence of a term in the bucket adds to each class's linear
    score, less the mean over the classes.  The size is the feature width.
    """
    from pyspark.sql import SparkSession
    added = model.stages[-1].coefficientMatrix.toArray() * model.stages[-2].idf.toArray()
    added = (added - added.mean(axis=0)).T.tolist()
    names = ", ".join(f"w_{CLASS_NAMES[c]} double" for c in range(len(CLASS_NAMES)))
    return SparkSession.getActiveSession().createDataFrame(
        [(bucket, *weights) for bucket, weights in enumerate(added)], f"bucket int, {names}")
