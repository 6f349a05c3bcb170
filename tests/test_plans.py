"""Physical-plan checks: pushdown, pruning, no Python rows, bounded windows."""

from __future__ import annotations

from pyspark.sql import functions as F

from revlens.operators import model as mdl
from revlens.operators.ordinals import assign_order
from revlens.plans import features, preparation
from tests.conftest import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_preparation_filter_reaches_the_scan(spark):
    plan = _plan(preparation.product_review_summary(spark, data_dir("sf0.001")))
    assert "PushedFilters: [In(Score, [1,2,3,4,5]), IsNotNull(ProductId), IsNotNull(Time)]" in plan
    assert "ReadSchema: struct<ProductId:string,Score:string,Time:string>" in plan


def test_text_work_runs_in_the_jvm(spark):
    source = data_dir("sf0.001")
    split_rows = preparation.split_table(spark, source)
    model = mdl.fit(split_rows.where(F.col("split") == "train"), max_iter=2)
    plans = [_plan(features.tfidf_vectors(spark, source)),
             _plan(features.top_terms_per_class(spark, source)),
             _plan(mdl.score(model, split_rows, keep=["Id", "label"]))]
    for plan in plans:
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_tokenizer_runs_once_per_row(spark):
    from revlens.operators import features as fe
    tokenized = fe.tokenize(preparation.prepared(spark, data_dir("sf0.001")))
    for df in (fe.bucket_collisions(tokenized), fe.top_terms(tokenized),
               fe.approx_distinct_terms(tokenized)):
        assert "size(UDF" not in _plan(df)


def test_numbering_window_sees_only_partition_counts(spark):
    df = spark.range(5000).select(F.col("id").cast("string").alias("Id"))
    plan = _plan(assign_order(df, [F.col("Id")]))
    assert plan.count("Exchange SinglePartition") == 1
    single = plan.split("Exchange SinglePartition", 1)[1]
    assert "HashAggregate(keys=[_part" in single.split("\n", 2)[1]
