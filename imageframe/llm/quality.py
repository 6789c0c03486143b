"""Document quality from text evidence and the record of the site it comes from.

Three sources are combined as log-odds: a document's own text, by a naive
Bayes classifier over binned text statistics; the share of good documents on
its host; and the share in its section (path) of the host.  Hosts and sections
with few labelled documents are shrunk towards the level above.  How strongly
is estimated from the data, by the method of moments.  All statistics are
grouped aggregations over every labelled document.  A document's own label is
left out of the record of its site, so that labelled and unlabelled documents
are judged alike.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from imageframe.llm import text as T
from imageframe.llm.storage import store
from imageframe.session import read_table, ship_package

#: Text statistics, each a share in [0, 1], and the number of bins of its logarithm.
STATISTICS = ("symbols", "digits", "capitals", "spaces", "newlines", "other_bytes", "repeated_words", "short_words")
BINS = 12

_CLASSES = np.zeros(256, np.int64)
for _class, _codes in enumerate((b"#&$%*|<>{}[]\\^~=_@+/", b"0123456789", bytes(range(65, 91)), b" \t", b"\n\r", bytes(range(128, 256))), 1):
    _CLASSES[list(_codes)] = _class


def _statistics(batches):
    """Bin number of each statistic of each text."""
    for batch in batches:
        data, offsets = T.utf8(batch.column("text"))
        rows = []
        for first, end, part, cuts in T.runs(data, offsets):
            n = end - first
            row = np.repeat(np.arange(n), np.diff(cuts))
            shares = np.bincount(row * 7 + _CLASSES[part], minlength=n * 7).reshape(n, 7)[:, 1:] / np.maximum(np.diff(cuts), 1)[:, None]
            starts, ends, words = T.word_spans(part, T.SPACES, cuts)
            count = np.diff(words)
            owner = np.repeat(np.arange(n), count)
            hashes = T.span_hash(T.prefix_sums(part), starts, ends)
            order = np.lexsort((hashes, owner))
            new = np.ones(len(order), bool)
            new[1:] = (hashes[order][1:] != hashes[order][:-1]) | (owner[order][1:] != owner[order][:-1])
            distinct = np.bincount(owner[order][new], minlength=n)
            short = np.bincount(owner, ends - starts <= 3, n)
            words = np.stack([1 - distinct / np.maximum(count, 1), short / np.maximum(count, 1)], 1)
            rows.append(np.column_stack([shares, words]))
        shares = np.concatenate(rows) if rows else np.zeros((0, len(STATISTICS)))
        bins = np.clip(BINS + np.floor(np.log2(np.maximum(shares, 1e-9)) * 1.5), 0, BINS - 1).astype(np.int32)
        lists = pa.FixedSizeListArray.from_arrays(pa.array(bins.ravel()), len(STATISTICS)).cast(pa.list_(pa.int32()))
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(c) for c in ("id", "host", "path", "good")), lists], ["id", "host", "path", "good", "bins"])


def _log_odds(p: Column) -> Column:
    return F.log(p / (1 - p))


def _strength(groups: DataFrame, prior: Column) -> float:
    """Prior observations worth of shrinkage, from the spread of group shares beyond chance (method of moments)."""
    chance = prior * (1 - prior)
    n, good = F.col("n"), F.col("good")
    spread, expected, weight = groups.where("n > 0").agg(
        F.sum(n * F.pow(good / n - prior, 2)), F.sum(chance), F.sum(n * chance)).first()
    count = groups.where("n > 1").count()
    if not count or not weight or spread <= expected:
        return 1e4  # no more spread than chance gives: rely on the level above
    return min(1e4, max(1.0, (weight - spread) / (spread - expected)))


def score_quality(docs: DataFrame, labels: DataFrame, host: Column, path: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Probability that each document is good.

    ``labels`` holds ``doc_id`` and ``quality`` (1 good, 0 bad); other values
    and rows without an id are not used, and an id labelled more than once is
    good only if all its labels are.  ``host`` and ``path`` are expressions over
    ``docs``; null counts as a site of its own.

    Returns one row per input row: the id, ``text_evidence`` (log-odds),
    ``host_share`` and ``path_share`` (shrunken shares of good among the other documents) and
    ``score``.  Null and empty texts are judged by the statistics of an empty
    text.  Without labels every score is one half.
    """
    ship_package(docs.sparkSession)
    known = (labels.where("doc_id IS NOT NULL AND quality IN (0, 1)").groupBy("doc_id").agg(F.min("quality").cast("int").alias("good"))
             .withColumnRenamed("doc_id", "labelled"))
    rows = docs.select(F.col(f"`{id_col}`").alias("id"), F.coalesce(host.cast("string"), F.lit("")).alias("host"),
                       F.coalesce(path.cast("string"), F.lit("")).alias("path"), F.lit(None).cast("int").alias("good"),
                       F.col(f"`{text_col}`").cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    # The texts are reduced to a few bins each before anything is shuffled.
    stats = rows.mapInArrow(_statistics, f"id {kind}, host string, path string, good int, bins array<int>").drop("good")
    stats = store(stats.join(known, F.col("id") == F.col("labelled"), "left").drop("labelled"), "quality-statistics")

    learnt = stats.where("good IS NOT NULL")
    sites = store(learnt.groupBy("host", "path").agg(F.count("*").alias("n"), F.sum("good").alias("good")), "quality-sites")
    n, good = sites.agg(F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.sum("good"), F.lit(0))).first()
    prior = (good + 1) / (n + 2)

    # One row for each statistic and bin: a table of fixed size.
    table = np.ones((2, len(STATISTICS), BINS))
    for k, b, g, m in learnt.select("good", F.posexplode("bins")).groupBy("pos", "col", "good").count().select("pos", "col", "good", "count").collect():
        table[g, k, b] += m
    table /= table.sum(2, keepdims=True)
    # Statistics depend on each other, so their evidence is averaged in part instead of fully added.
    weights = (np.log(table[1]) - np.log(table[0])) / math.sqrt(len(STATISTICS)) * 1.5
    evidence = sum(F.element_at(F.array(*map(F.lit, weights[k].tolist())), F.col("bins")[k] + 1) for k in range(len(STATISTICS)))

    hosts = sites.groupBy("host").agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
    host_strength = _strength(hosts, F.lit(prior))
    host_share = lambda n, good, prior: (good + host_strength * prior) / (n + host_strength)
    paths = sites.join(hosts.select("host", host_share(F.col("n"), F.col("good"), F.lit(prior)).alias("host_share")), "host")
    path_strength = _strength(paths, F.col("host_share"))

    # Counts of the labelled documents of a site, less the document itself.
    own, own_good = F.col("good").isNotNull().cast("int"), F.coalesce("good", F.lit(0))
    others = lambda name: (F.coalesce(F.col(f"{name}_n"), F.lit(0)) - own, F.coalesce(F.col(f"{name}_good"), F.lit(0)) - own_good)
    other_prior = (F.lit(good) - own_good + 1) / (F.lit(n) - own + 2)
    path_n, path_good = others("path")
    judged = (stats.select("id", "host", "path", "good", evidence.alias("text_evidence"))
              .join(hosts.select("host", F.col("n").alias("host_n"), F.col("good").alias("host_good")), "host", "left")
              .join(sites.select("host", "path", F.col("n").alias("path_n"), F.col("good").alias("path_good")), ["host", "path"], "left")
              .withColumn("host_share", host_share(*others("host"), other_prior))
              .withColumn("path_share", (path_good + path_strength * F.col("host_share")) / (path_n + path_strength)))
    odds = F.col("text_evidence") + _log_odds(F.col("path_share"))
    return judged.select(F.col("id").alias(id_col), "text_evidence", "host_share", "path_share", (1 / (1 + F.exp(-odds))).alias("score"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document; the source stands for its host and the language for its section."""
    scored = score_quality(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"), F.col("source"), F.col("lang"))
    return scored.withColumn("keep", F.col("score") >= 0.5)
