"""The command line runs a job end to end with paths as arguments."""

from __future__ import annotations

import os

from revlens.cli import main
from tests.conftest import data_dir


def test_cli_train_then_report(spark, scratch_dir):
    source = data_dir("sf0.001")
    assert main(["train", "--source", source, "--model", f"{scratch_dir}/model",
                 "--output", f"{scratch_dir}/out"]) == 0
    assert os.path.isdir(f"{scratch_dir}/model/metadata")
    assert main(["report", "offline", "--source", source, "--output", f"{scratch_dir}/r"]) == 0
    assert spark.read.json(f"{scratch_dir}/r").count() == 1
    assert main(["score-stream", "--source", source, "--model", f"{scratch_dir}/model",
                 "--output", f"{scratch_dir}/preds", "--checkpoint", f"{scratch_dir}/ck"]) == 0
    assert spark.read.parquet(f"{scratch_dir}/preds").count() == \
        spark.read.parquet(f"{source}/review_messages.parquet").count()
