"""Toxicity scores from character n-grams.

The classifier is linear over hashed character n-grams.  A feature is the
(damped) count of an n-gram in a text, scaled by the n-gram's naive Bayes
log-count ratio: how much larger its share is in toxic texts than in others.
A logistic regression over the scaled features and the text's length sets the
weights.  N-grams are counted with a Spark aggregation over a bounded sample
of labelled texts; the fitted weights have a fixed size and are applied to
whole texts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from imageframe.llm import text as T
from imageframe.llm.storage import store
from imageframe.session import read_table, ship_package

#: N-gram sizes in bytes, and bits of the hash that names an n-gram.
SIZES = (5, 7)
BITS = 20
#: Labelled texts used for fitting, at most: those whose ids have the smallest hashes.
TRAINING_ROWS = 8_000
#: N-grams kept as features: those whose counts differ most surely between the classes.
FEATURES = 1_000
#: An n-gram must stand in so many toxic texts of the sample.
LEAST_TEXTS = 3
THRESHOLD = 0.7


@dataclass(frozen=True)
class ToxicityModel:
    """``slot`` maps an n-gram to its feature number (-1: none)."""

    slot: np.ndarray
    weights: np.ndarray
    length_weight: float
    bias: float

    def score(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        total = self.bias + self.length_weight * _length(np.diff(offsets))
        row, feature, count = _features(data, offsets, self.slot)
        total += np.bincount(row, self.weights[feature] * np.log1p(count), len(total))
        return 1 / (1 + np.exp(-np.clip(total, -500, 500)))


def _length(n_bytes):
    return np.log1p(np.asarray(n_bytes) / 1000)


def _features(data: np.ndarray, offsets: np.ndarray, slot: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, feature and count of the n-grams of each text; n-grams never span two rows.

    Without ``slot`` every n-gram is a feature.
    """
    sums = T.prefix_sums(T.lower_ascii(data))
    found = []
    for size in SIZES:
        features = (T.gram_hash(sums, size) >> np.uint64(64 - BITS)).astype(np.int64)
        if slot is not None:
            features = slot[features]
        at = np.flatnonzero(features >= 0)
        row = np.searchsorted(offsets, at, "right") - 1
        inside = at + size <= offsets[row + 1]
        found.append((row[inside] << BITS) + features[at[inside]])
    pairs, counts = np.unique(np.concatenate(found), return_counts=True)
    return pairs >> BITS, pairs & ((1 << BITS) - 1), counts


def _count_grams(batches):
    """Occurrences of each n-gram in toxic and in other texts, and its number of toxic texts, batch by batch."""
    for batch in batches:
        data, offsets = T.utf8(batch.column("text"))
        toxic = batch.column("label").to_numpy() == 1
        sums = np.zeros((3, 1 << BITS))
        for first, _, part, cuts in T.runs(data, offsets):
            row, feature, count = _features(part, cuts)
            bad = toxic[first + row]
            for k, weight in enumerate((count * bad, count * ~bad, bad)):
                sums[k] += np.bincount(feature, weight, 1 << BITS)
        seen = np.flatnonzero(sums.any(0))
        yield pa.RecordBatch.from_arrays(
            [pa.array(seen.astype(np.int32)), *(pa.array(sums[k, seen].astype(np.int64)) for k in range(3))],
            ["gram", "toxic", "other", "texts"])


def _log_ratio_rows(slot: np.ndarray):
    """Label, length and features of each text of the sample."""

    def run(batches):
        for batch in batches:
            data, offsets = T.utf8(batch.column("text"))
            for first, end, part, cuts in T.runs(data, offsets):
                row, feature, count = _features(part, cuts, slot)
                ends = pa.array(np.searchsorted(row, np.arange(end - first + 1)).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("label").slice(first, end - first), pa.array(np.diff(cuts)),
                     pa.ListArray.from_arrays(ends, pa.array(feature.astype(np.int32))),
                     pa.ListArray.from_arrays(ends, pa.array(count.astype(np.int32)))],
                    ["label", "n_bytes", "features", "counts"])

    return run


def fit_toxicity(texts: DataFrame, ridge: float = 1.0) -> ToxicityModel:
    """Fit the classifier on the columns ``text`` and ``label`` (0 or 1) of a bounded sample.

    Without texts of both classes every score is the share of toxic texts,
    or one half for an empty sample.
    """
    ship_package(texts.sparkSession)
    rows, toxic, toxic_bytes, all_bytes = texts.agg(
        F.count("*"), F.coalesce(F.sum("label"), F.lit(0)), F.coalesce(F.sum(F.col("label") * F.octet_length("text")), F.lit(0)),
        F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    slot = np.full(1 << BITS, -1, np.int32)
    if toxic == 0 or toxic == rows:
        share = (toxic + 1) / (rows + 2)
        return ToxicityModel(slot, np.zeros(1), 0.0, float(np.log(share / (1 - share))))
    # At most one row for each of the 2**BITS n-gram codes.
    counts = (texts.mapInArrow(_count_grams, "gram int, toxic bigint, other bigint, texts bigint")
              .groupBy("gram").agg(*(F.sum(c).alias(c) for c in ("toxic", "other", "texts")))
              .where(F.col("texts") >= LEAST_TEXTS).toArrow().sort_by("gram"))
    p, q = (counts[c].to_numpy().astype(float) for c in ("toxic", "other"))
    ratio = np.log((p + 1) / (toxic_bytes + 1)) - np.log((q + 1) / (all_bytes - toxic_bytes + 1))
    share = toxic_bytes / max(all_bytes, 1)
    evidence = p * np.log(np.maximum(p, 1) / np.maximum((p + q) * share, 1e-9)) + q * np.log(
        np.maximum(q, 1) / np.maximum((p + q) * (1 - share), 1e-9))
    order = np.argsort(-evidence, kind="stable")[:FEATURES]
    slot[counts["gram"].to_numpy()[order]] = np.arange(len(order), dtype=np.int32)
    ratio = ratio[order]

    sample = texts.mapInArrow(_log_ratio_rows(slot), "label int, n_bytes bigint, features array<int>, counts array<int>").toArrow()
    features, count = (sample[c].combine_chunks() for c in ("features", "counts"))
    row = np.repeat(np.arange(len(features)), features.value_lengths().to_numpy())
    features, count = features.flatten().to_numpy(), count.flatten().to_numpy()
    x = np.ones((sample.num_rows, len(order) + 2))  # the last column is the bias
    x[:, :-2] = 0
    x[row, features] = np.log1p(count) * ratio[features]
    x[:, -2] = _length(sample["n_bytes"].to_numpy())
    weights, bias = _logistic(x, sample["label"].to_numpy().astype(float), ridge)
    return ToxicityModel(slot, weights[:-1] * ratio, float(weights[-1]), bias)


def _logistic(x: np.ndarray, y: np.ndarray, ridge: float) -> tuple[np.ndarray, float]:
    """Ridge-penalised logistic regression by Newton steps with halving.

    The last column of ``x`` is all ones; its weight, the bias, is hardly penalised.
    """
    penalty = np.full(x.shape[1], ridge)
    penalty[-1] = 1e-6
    w = np.zeros(x.shape[1])

    def loss(w):
        z = x @ w
        return (np.logaddexp(0, z) - y * z).sum() + 0.5 * (penalty * w * w).sum()

    now = loss(w)
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -500, 500)))
        slope = x.T @ (p - y) + penalty * w
        curve = np.diag(penalty)
        for a in range(0, len(x), 1000):  # in blocks, to hold no second copy of x
            block, chance = x[a : a + 1000], p[a : a + 1000, None]
            curve += (block * (chance * (1 - chance))).T @ block
        step = np.linalg.solve(curve, slope)
        scale = 1.0
        while (new := loss(w - scale * step)) > now and scale > 1e-4:
            scale /= 2
        if now - new < 1e-6 * max(1.0, now):
            break
        w, now = w - scale * step, new
    return w[:-1], float(w[-1])


def training_fold(id_col: Column) -> Column:
    """Whether a row may be learnt from; a third of all ids, by checksum, is held out."""
    return F.crc32(id_col.cast("string").cast("binary")) % 3 != 1


def train_toxicity(docs: DataFrame, labels: DataFrame, max_rows: int = TRAINING_ROWS) -> ToxicityModel:
    """Fit on at most ``max_rows`` labelled documents outside the held-out third.

    Rows without an id, or with a label other than 0 and 1, are not used; an
    id labelled more than once counts as toxic if any of its labels does.
    """
    chosen = (labels.where("toxic IN (0, 1)").where(training_fold(F.col("doc_id")))
              .groupBy("doc_id").agg(F.max("toxic").cast("int").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))
    # The sample is bounded by max_rows, so its ids can be broadcast.
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(F.col("text").cast("string"), "label")
    return fit_toxicity(store(sample, "toxicity-texts"))


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """Score of a text between 0 and 1; higher means likelier toxic.

    Null and empty texts get the score of a text without known n-grams.
    """

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        data, offsets = T.utf8(texts)
        scores = [model.score(part, cuts) for _, _, part, cuts in T.runs(data, offsets)]
        return pa.array(np.concatenate(scores) if scores else [], pa.float64())

    return score(text.cast("string"))


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, by a classifier that never saw the held-out third of the labels."""
    docs = read_table(spark, data_dir, "documents")
    model = train_toxicity(docs, read_table(spark, data_dir, "labels"))
    scored = docs.select("doc_id", toxicity(F.col("text"), model).alias("score"))
    return scored.select("doc_id", (~training_fold(F.col("doc_id"))).alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
