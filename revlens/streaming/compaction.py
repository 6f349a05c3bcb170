"""Merge the small files of finished batches, while a stream writes and reports read.

Batches are merged into folders of their own beside them, which readers see all at
once when they are complete (see ``sinks.segments``).  Until then, and if merging
fails, they read the batches.  Replaced folders stay for readers that had begun.
"""

from __future__ import annotations

import math
import time
import uuid

from pyspark.sql import SparkSession

from revlens.streaming import sinks

TARGET_BYTES = 128 << 20


class Compactor:
    """Keeps the files of one table near ``target_bytes``.  Use one per table."""

    def __init__(self, output: str, target_bytes: int = TARGET_BYTES):
        self.output, self.target_bytes = output.rstrip("/"), target_bytes
        self.replaced: list[tuple[float, str]] = []

    def run(self, spark: SparkSession) -> int:
        """Merge what is small and finished; the number of folders merged.

        The newest batch is left alone: its stream may still write it again.
        Neighbours are merged, so that every merged folder stands for a range of
        batches; one that has grown to full files is never written again.
        """
        self._clean(spark)
        merged, group = 0, []
        for segment in [*sinks.segments(spark, self.output)[:-1], None]:
            if segment is not None:
                files, size = sinks.data_files(spark, segment.path)
                if size < files * self.target_bytes / 2:
                    group.append((segment, files, size))
                    continue
            if sum(files for _, files, _ in group) > math.ceil(sum(size for *_, size in group) / self.target_bytes):
                self._merge(spark, [s for s, _, _ in group], sum(size for *_, size in group))
                merged += len(group)
            group = []
        return merged

    def _merge(self, spark: SparkSession, group: list[sinks.Segment], size: int) -> None:
        name = f"{group[0].first}-{group[-1].last}-{uuid.uuid4().hex}"
        path = f"{self.output}/{sinks.MERGED}/{name}"
        rows = sinks.read_segments(spark, self.output, group)
        rows.coalesce(max(1, math.ceil(size / self.target_bytes))).write.parquet(path)
        sinks.made_here(path)
        self.replaced += [(time.time(), s.path) for s in group]

    def _clean(self, spark: SparkSession) -> None:
        """Delete replaced folders that this process wrote, once no reader needs them."""
        now = time.time()
        for replaced, path in self.replaced:
            if now - replaced >= sinks.KEEP_SECONDS:
                sinks.delete_made_here(spark, path)
        self.replaced = [r for r in self.replaced if now - r[0] < sinks.KEEP_SECONDS]
