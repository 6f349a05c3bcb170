"""Document quality by hierarchical empirical Bayes.

A document's own evidence comes from a naive Bayes classifier over a few
measures of its text.  Its site (host) and section (path) have a share of good
documents, estimated from the posteriors of all their documents.  Sparse
sections shrink towards their host and sparse hosts towards the corpus; how
strongly is estimated from how much they differ.  All of it is grouped
aggregation over DataFrames.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.llm.stored import stored

STEPS = 12


def measures(text: Column) -> dict[str, Column]:
    """Measures from 0 to ``STEPS`` that tell prose from junk in any language."""
    size = F.greatest(F.length(text), F.lit(1))
    parts = F.split(text, r"\s+")
    count = F.size(parts)

    def share(part: Column, whole: Column, scale: float = 1.0) -> Column:
        return F.least(F.lit(STEPS), F.floor(part / whole * (STEPS * scale))).cast("int")

    def without(pattern: str) -> Column:
        return size - F.length(F.regexp_replace(text, pattern, ""))

    return {
        "length": F.least(F.lit(STEPS), F.floor(F.log2(size))).cast("int"),
        "distinct": share(F.size(F.array_distinct(parts)), count),
        "marks": share(without(r"[^\p{L}\p{N}\s]+"), size, 4),
        "capitals": share(without(r"\p{Lu}+"), size, 2),
        "word_size": F.least(F.lit(STEPS), F.floor(size / count)).cast("int"),
    }


@dataclass
class Evidence:
    """Log odds of a good document by measure and step, and overall."""

    odds: dict[tuple[str, int], float]
    base: float

    def column(self) -> Column:
        total = F.lit(0.0)
        if self.odds:
            table = F.create_map(*[F.lit(x) for (name, step), value in self.odds.items()
                                   for x in (f"{name}{step}", value)])
            for name in sorted({name for name, _ in self.odds}):
                total = total + F.coalesce(table[F.concat(F.lit(name), F.col(name))], F.lit(0.0))
        return total


def learn_evidence(measured: DataFrame, labels: DataFrame, label: str = "quality") -> Evidence:
    """Count steps per class over all labelled documents."""
    known = labels.select(labels["doc_id"].alias("key"), labels[label].cast("int").alias("label")).where(
        "key is not null and label in (0, 1)")
    names = [c for c in measured.columns if c not in ("key", "host", "path")]
    steps = F.explode(F.array(*[F.struct(F.lit(n).alias("name"), F.col(n).alias("step")) for n in names]))
    counts = (measured.join(known, "key").select("label", steps.alias("at"))
              .groupBy("at.name", "at.step").agg(F.sum("label").alias("good"),
                                                 F.sum(1 - F.col("label")).alias("bad")).collect())
    good = sum(r.good for r in counts) / len(names)
    bad = sum(r.bad for r in counts) / len(names)
    base = math.log((good + 1) / (bad + 1))
    return Evidence({(r.name, r.step): math.log((r.good + 0.5) / (r.bad + 0.5)) - base for r in counts}, base)


def prior_weight(groups: DataFrame, prior: Column) -> float:
    """How many documents the prior of a group's share of good ones counts for.

    ``groups`` has ``n`` documents and the sum ``good`` of their posteriors.  The
    weight follows from the groups' variance: few if they differ much, many if
    they are alike.
    """
    noise = prior * (1 - prior)
    sums = groups.agg(F.sum(F.col("n") * F.pow(F.col("good") / F.col("n") - prior, 2)).alias("far"),
                      F.sum(noise).alias("noise"), F.sum(F.col("n") * noise).alias("most")).first()
    between = max((sums.far or 0.0) - (sums.noise or 0.0), 0.0) / max(sums.most or 0.0, 1e-9)
    return min(1 / max(between, 1e-4), 1e4)


def shrunk(n: Column, good: Column, prior: Column, weight: float) -> Column:
    """The share of good documents of a group, shrunk towards ``prior``."""
    return (good + weight * prior) / (n + weight)


def score_quality(docs: DataFrame, labels: DataFrame, host: Column, path: Column,
                  label: str = "quality", key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: ``evidence``, ``host_share``, ``path_share``, ``score``, ``kept``.

    ``score`` is the probability that the document is good; ``kept`` is true
    from 0.5 on.  Null texts count as empty, and null hosts and paths are
    groups of their own.  Without labels every document scores 0.5.
    """
    body = F.coalesce(docs[text].cast("string"), F.lit(""))
    measured = stored(docs.select(
        docs[key].alias("key"), F.coalesce(host.cast("string"), F.lit("")).alias("host"),
        F.coalesce(path.cast("string"), F.lit("")).alias("path"),
        *[m.alias(name) for name, m in measures(body).items()]), "quality-measures")
    learned = learn_evidence(measured, labels, label)
    base = 1 / (1 + math.exp(-learned.base))
    posterior = 1 / (1 + F.exp(-(F.col("evidence") + F.lit(learned.base))))
    rows = measured.select("key", "host", "path", learned.column().alias("evidence")).withColumn(
        "good", posterior)
    sections = stored(rows.groupBy("host", "path").agg(
        F.count(F.lit(1)).alias("n"), F.sum("good").alias("good")), "quality-sections")
    hosts = stored(sections.groupBy("host").agg(F.sum("n").alias("host_n"), F.sum("good").alias("host_good")),
                   "quality-sections")
    host_weight = prior_weight(hosts.toDF("host", "n", "good"), F.lit(base))
    sections = sections.withColumnsRenamed({"n": "path_n", "good": "path_good"}).join(hosts, "host")
    host_share = shrunk(F.col("host_n"), F.col("host_good"), F.lit(base), host_weight)
    path_weight = prior_weight(sections.select(F.col("path_n").alias("n"), F.col("path_good").alias("good"),
                                               host_share.alias("prior")), F.col("prior"))
    # A document is judged by the others of its site: its own evidence counts once.
    rows = rows.join(stored(sections, "quality-sections"), ["host", "path"]).withColumn("host_share", shrunk(
        F.col("host_n") - 1, F.col("host_good") - F.col("good"), F.lit(base), host_weight)).withColumn(
        "path_share", shrunk(F.col("path_n") - 1, F.col("path_good") - F.col("good"), F.col("host_share"), path_weight))
    odds = F.col("evidence") + F.log(F.col("path_share") / (1 - F.col("path_share")))
    return (rows.select(F.col("key").alias(key), "evidence", "host_share", "path_share",
                        (1 / (1 + F.exp(-odds))).alias("score"))
            .withColumn("kept", F.col("score") >= 0.5))
