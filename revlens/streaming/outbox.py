"""Pass stored predictions on to subscribers, each once, also after failures."""

from __future__ import annotations

import logging

from py4j.protocol import Py4JError
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from revlens.streaming.sinks import BATCH_COL, batch_ids, read_appended, write_batch


class Outbox:
    """Sends the batches of a predictions table to a feed, in order.

    The table itself is the outbox.  A batch has arrived once its folder in the feed
    is finished, so nothing else has to be remembered, and what a broken feed
    misses is sent when it works again.
    """

    def __init__(self, predictions: str, feed: str, schema):
        self.predictions, self.feed, self.schema = predictions, feed, schema
        self.arrived: int | None = None  # not known until the feed answers

    def send(self, spark: SparkSession) -> bool:
        """Send all batches that haven't arrived; False if the feed failed."""
        try:
            if self.arrived is None:
                self.arrived = max(batch_ids(spark, self.feed), default=-1)
            waiting = read_appended(spark, self.predictions, self.schema, keep_batch_id=True).where(
                F.col(BATCH_COL) > self.arrived)
            for row in waiting.select(BATCH_COL).distinct().orderBy(BATCH_COL).collect():
                rows = waiting.where(F.col(BATCH_COL) == row[0]).drop(BATCH_COL)
                body = F.to_json(F.struct(*rows.columns), {"ignoreNullFields": "false"})
                write_batch(rows.select(body.alias("value")), self.feed, row[0], fmt="text")
                self.arrived = row[0]
        except (PySparkException, Py4JError):
            logging.getLogger(__name__).exception("the feed %s takes nothing after batch %s", self.feed, self.arrived)
            return False
        return True
