"""Document quality by rules, and by how unusual a document's rule statistics are.

Two plain rules reject a document: it is too short, or too many of its words
stand in repeated passages.  An isolation forest judges the others.  Its trees
split all of them at random values of random statistics; a document that soon
stands among few is unusual.  How short the mean path to that point may be is
calibrated on all documents labelled good or bad.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from imageframe.llm import text as T
from imageframe.llm.storage import store
from imageframe.operators.ranking import group_scan
from imageframe.session import read_table, ship_package

#: A document with fewer words fails.
LEAST_WORDS = 20
#: So do documents with a larger percentage of words in repeated runs of WINDOW words.
MOST_REPEATED = 30
WINDOW = 8
TREES = 200
#: The depth at which the splitting ends.
DEPTH = 8

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_digits", "n_marks", "n_lines")
#: Shares that ordinary text stays below.
USUAL = {
    ("n_symbols", "n_words"): 0.1, ("n_marks", "n_words"): 0.5, ("word_chars", "n_words"): 10, ("n_capitals", "word_chars"): 0.3,
    ("n_digits", "word_chars"): 0.3, ("n_dup_lines", "n_lines"): 0.4,
}
_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
_CAPITALS = np.isin(np.arange(256), range(65, 91))
_DIGITS = np.isin(np.arange(256), range(48, 58))
_MARKS = np.isin(np.arange(256), list(b"!?.,;:"))
_NEWLINE = np.arange(256) == 10
_BEGINS = (np.arange(256) & 0xC0) != 0x80  # the first byte of each character


def _repeated(group: np.ndarray, value: np.ndarray, later_only: bool) -> np.ndarray:
    """Whether each value also stands elsewhere in its group, or, with ``later_only``, earlier in it."""
    order = np.lexsort((np.arange(len(value)), value, group))
    same = (value[order][1:] == value[order][:-1]) & (group[order][1:] == group[order][:-1])
    found = np.zeros(len(value), bool)
    found[order[1:][same]] = True
    if not later_only:
        found[order[:-1][same]] = True
    return found


def _counts(data: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """The COUNTS of each text."""
    n = len(cuts) - 1
    sums = T.prefix_sums(data)
    starts, ends, first = T.word_spans(data, T.SPACES, cuts)
    line_starts, line_ends, first_line = T.word_spans(data, _NEWLINE, cuts)
    worded = np.searchsorted(starts, line_starts) < np.searchsorted(starts, line_ends)
    line_row = np.repeat(np.arange(n), np.diff(first_line))[worded]
    copies = _repeated(line_row, T.span_hash(sums, line_starts[worded], line_ends[worded]), later_only=True)

    windows, first_window = T.shingle_hashes(T.span_hash(sums, starts, ends), first, WINDOW)
    row = np.repeat(np.arange(n), np.diff(first_window))
    at = np.flatnonzero(_repeated(row, windows, later_only=False))
    begin = first[row[at]] + at - first_window[row[at]]
    cover = np.zeros(len(starts) + WINDOW + 1, np.int64)
    np.add.at(cover, begin, 1)
    np.add.at(cover, begin + WINDOW, -1)
    inside = np.concatenate([[0], np.cumsum(np.cumsum(cover[: len(starts)]) > 0)])

    def chars(kind):
        total = np.concatenate([[0], np.cumsum(kind[data])])
        return total[cuts[1:]] - total[cuts[:-1]]

    return np.column_stack([
        np.diff(first), chars(_BEGINS & ~T.SPACES), chars(_SYMBOLS), np.bincount(line_row[copies], minlength=n), inside[first[1:]] - inside[first[:-1]],
        chars(_CAPITALS), chars(_DIGITS), chars(_MARKS), np.bincount(line_row, minlength=n)])


def _count_texts(batches):
    for batch in batches:
        data, offsets = T.utf8(batch.column("text"))
        found = [_counts(part, cuts) for _, _, part, cuts in T.runs(data, offsets)]
        table = np.concatenate(found) if found else np.zeros((0, len(COUNTS)), np.int64)
        yield pa.RecordBatch.from_arrays([batch.column("id"), *(pa.array(c) for c in table.T.astype(np.int64))], ["id", *COUNTS])


def rule_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id and COUNTS, taken over the whole text.

    Words are runs of characters other than spaces and control characters.
    ``n_dup_lines`` counts lines that equal an earlier one, ``n_repeat_words``
    the words in runs of WINDOW words that stand in the text more than once.
    Null texts count as empty; repeated rows stay.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(_count_texts, f"id {kind}, " + ", ".join(f"{c} bigint" for c in COUNTS))


def breaks_rules() -> Column:
    """Whether a row of :func:`rule_statistics` is too short or repeats itself."""
    return (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))


def _excess() -> list[Column]:
    """What the trees split: how far each share is above USUAL.

    Ordinary documents all lie at zero, so only what is odd about a document can part it from them.
    """
    return [F.greatest(F.col(part) / F.greatest(F.col(whole), F.lit(1)) - F.lit(float(most)), F.lit(0.0)).alias(f"excess_{i}")
            for i, ((part, whole), most) in enumerate(USUAL.items())]


def _usual_path(n: np.ndarray) -> np.ndarray:
    """Mean path length of a search that fails among ``n`` rows: what a leaf of n rows adds."""
    several = np.maximum(n, 2)
    return np.where(n < 2, 0.0, 2 * (np.log(several - 1) + 0.5772156649) - 2 * (several - 1) / several)


@dataclass(frozen=True)
class IsolationForest:
    """Trees as arrays: the children of node i are 2i + 1 and 2i + 2, and ``feature`` is -1 in a leaf."""

    feature: np.ndarray
    split: np.ndarray
    path: np.ndarray

    def node(self, tree: int, x: np.ndarray, depth: int = DEPTH) -> np.ndarray:
        """The node of a tree that each row has reached after ``depth`` splits."""
        feature, split, rows = self.feature[tree], self.split[tree], np.arange(len(x))
        node = np.zeros(len(x), np.int64)
        for _ in range(depth):
            k = feature[node]
            node = np.where(k < 0, node, 2 * node + 1 + (x[rows, k] >= split[node]))
        return node

    def path_length(self, x: np.ndarray) -> np.ndarray:
        """Mean number of splits until a row stands alone."""
        total = np.zeros(len(x))
        for tree, path in enumerate(self.path):
            total += path[self.node(tree, x)]
        return total / len(self.path)


def _reached(forest: IsolationForest, depth: int, x: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Tree, node, number of rows, lowest and highest values for each node at ``depth`` that some of ``x`` reach.

    ``rows`` says how many rows each line of ``x`` stands for.
    """
    found = []
    for tree in range(len(forest.feature)):
        node = forest.node(tree, x, depth)
        at = np.flatnonzero(node >= 2**depth - 1)
        at = at[np.argsort(node[at], kind="stable")]
        if len(at):
            begin = np.flatnonzero(np.diff(node[at], prepend=-1))
            found.append(np.column_stack([np.full(len(begin), tree), node[at][begin], np.add.reduceat(rows[at], begin),
                                          np.minimum.reduceat(x[at], begin), np.maximum.reduceat(x[at], begin)]))
    return np.concatenate(found) if found else np.zeros((0, 3 + 2 * x.shape[1]))


def _merged(found: np.ndarray) -> np.ndarray:
    """One line for each tree and node, from lines of :func:`_reached` about different rows."""
    found = found[np.lexsort((found[:, 1], found[:, 0]))]
    begin = np.flatnonzero(np.diff(found[:, :2], axis=0, prepend=-1).any(axis=1))
    low, high = np.split(found[:, 3:], 2, axis=1)
    return np.column_stack([found[begin, :2], np.add.reduceat(found[:, 2], begin), np.minimum.reduceat(low, begin), np.maximum.reduceat(high, begin)])


def grow_forest(x: np.ndarray | Callable, trees: int = TREES, seed: int = 123) -> IsolationForest:
    """Split all rows at random values of random columns, level by level.

    ``x`` holds the rows, or is a function of the forest so far and the depth
    that returns what :func:`_reached` does, ordered by tree and node.
    """
    reached = x if callable(x) else lambda forest, depth: _reached(forest, depth, x, np.ones(len(x)))
    rng, size = np.random.default_rng(seed), 2 ** (DEPTH + 1)
    forest = IsolationForest(np.full((trees, size), -1), np.zeros((trees, size)), np.zeros((trees, size)))
    for depth in range(DEPTH + 1):
        found = reached(forest, depth)
        tree, node = found[:, :2].astype(np.int64).T
        low, high = np.split(found[:, 3:], 2, axis=1)
        forest.path[tree, node] = depth + _usual_path(found[:, 2])
        varied = high > low
        parted = np.flatnonzero(varied.any(axis=1))
        if depth == DEPTH or not len(parted):
            break
        draws = rng.random((len(parted), varied.shape[1] + 1))
        k = np.argmax(np.where(varied[parted], draws[:, 1:], -1), axis=1)
        tree, node, low, high = tree[parted], node[parted], low[parted, k], high[parted, k]
        forest.feature[tree, node], forest.split[tree, node] = k, low + draws[:, 0] * (high - low)
        for child in (1, 2):
            forest.path[tree, 2 * node + child] = depth + 1
    return forest


def fit_forest(stats: DataFrame, seed: int = 123) -> IsolationForest:
    """Grow a forest on all rows of ``stats`` in Spark: one job a level, which returns a row for each node."""
    names = [f"excess_{i}" for i in range(len(USUAL))]
    # Equal documents go the same way in every tree.
    points = store(stats.select(*_excess()).groupBy(*names).agg(F.count("*").cast("double").alias("rows")), "rule-excesses")
    # A task returns at most one row for each node. Few points to a task would mean a row for each point and tree.
    points = points.coalesce(points.count() // (TREES * 2**DEPTH) + 1)
    bounds = [f"{end}_{i}" for end in ("low", "high") for i in range(len(names))]
    columns = ["tree", "node", "rows", *bounds]

    def reached(forest, depth):
        def run(batches):
            found = np.zeros((0, len(columns)))
            for batch in batches:
                x = np.column_stack([batch.column(c).to_numpy() for c in names])
                found = _merged(np.concatenate([found, _reached(forest, depth, x, batch.column("rows").to_numpy())]))
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in found.T], columns)

        parts = points.mapInArrow(run, ", ".join(f"{c} double" for c in columns))
        ends = [(F.min if c.startswith("low") else F.max)(c).alias(c) for c in bounds]
        nodes = parts.groupBy("tree", "node").agg(F.sum("rows").alias("rows"), *ends).toArrow()
        return np.column_stack([c.to_numpy() for c in nodes.sort_by([("tree", "ascending"), ("node", "ascending")]).columns])

    return grow_forest(reached, seed=seed)


def shortest_path(labelled: DataFrame) -> float:
    """The limit of ``path_length`` that separates rows with ``good`` 1 and 0 best, over all of them.

    The share of bad rows up to it minus that of good ones is greatest.  With
    one class only, or if no limit helps, it is -1: nothing is too unusual.
    """
    paths = labelled.groupBy("path_length").agg(F.sum("good").alias("good"), F.sum(1 - F.col("good")).alias("bad"))
    paths = store(paths, "rule-paths")
    good, bad = paths.agg(F.sum("good"), F.sum("bad")).first()
    if not good or not bad:
        return -1.0
    up_to = group_scan(paths, [], ["path_length"], {"goods": ("good", "sum"), "bads": ("bad", "sum")})
    gain, limit = up_to.select((F.col("bads") * good - F.col("goods") * bad).alias("gain"), "path_length").orderBy(F.desc("gain"), "path_length").first()
    if gain <= 0:
        return -1.0
    return (limit + paths.where(F.col("path_length") > limit).agg(F.min("path_length")).first()[0]) / 2


def judge_documents(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rule statistics of each document, ``broken`` (it breaks a rule), ``path_length`` and ``kept``.

    ``labels`` holds ``doc_id`` and ``quality`` (1 good, 0 bad); other values
    and rows without an id are not used, and an id labelled more than once is
    good only if all its labels are.  All documents that break no rule are
    learnt from.  Without labels of both classes the rules alone decide.  Null
    and empty texts break the first rule; repeated rows are judged alike; no
    documents give no rows.
    """
    stats = store(rule_statistics(docs, id_col, text_col).withColumn("broken", breaks_rules()), "rule-statistics")
    known = labels.where("doc_id IS NOT NULL AND quality IN (0, 1)").groupBy("doc_id").agg(F.min("quality").cast("int").alias("good"))
    forest = fit_forest(stats.where("NOT broken"))

    @F.arrow_udf("double")
    def path_length(*excess: pa.Array) -> pa.Array:
        return pa.array(forest.path_length(np.column_stack([c.to_numpy() for c in excess])), pa.float64())

    judged = store(stats.withColumn("path_length", path_length(*_excess())), "rule-paths")
    shortest = shortest_path(judged.where("NOT broken").join(known, F.col("id") == F.col("doc_id")))
    return judged.select(F.col("id").alias(id_col), *COUNTS, "broken", "path_length", (~F.col("broken") & (F.col("path_length") > shortest)).alias("kept"))


def usual_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule statistics of every document, and whether it passes the rules and is usual enough to keep."""
    judged = judge_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", F.col("broken").alias("base_failed"), "kept", "path_length")
