"""Secrets in documents: fixed patterns, and a linear-chain conditional random field.

The patterns find credentials of known form.  The field learns from them what
secrets look like and what stands around them, and adds others.  It tags the
words of each line as the begin, the inside or the outside of a secret, from
their shape, the neighbouring words and features of the whole text; the best
tags of a line are decoded with the Viterbi algorithm.

So that the field does not just repeat the patterns, each line it learns from
shows how irregular its words are, but only some of what tells the known kinds
apart (keywords, prefixes, alphabets); the rest is hidden from it.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from imageframe.llm import text as T
from imageframe.session import read_table, ship_package

# Kinds of known secrets in the order of the report: pattern, the group whose length counts, and its least length.
PATTERNS = {
    "assign": (r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE, 2, 12),
    "access": (r"AKIA[A-Z0-9]+", re.ASCII, 0, 18),
    "hex": (r"[0-9a-f]+", re.ASCII, 0, 16),
}
KEYWORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
MODEL_KIND = "crf"

#: Texts the field is trained on, at most: those with the smallest hashes.  Of their lines without
#: a secret, about one in ``PLAIN_LINES`` is used, chosen by a hash of the line.  Secrets thus weigh more than their
#: share of the text: a missed one costs more than a false alarm.
TRAINING_ROWS = 4_000
PLAIN_LINES = 20

OUT, BEGIN, INSIDE = range(3)
N_FEATURES = 9
_BITS = 15
_HIDDEN = 1 << _BITS  # the feature without weight that stands for those not shown
_OPEN = 1  # the first kind of feature is always shown
_BARRED = -1e4  # an inside word cannot follow an outside word or start a line
_LINE_ENDS = np.isin(np.arange(256), [10, 13])
_SEPARATORS = np.array([c < 128 and not chr(c).isalnum() and chr(c) not in "+/_-" for c in range(256)])
_KINDS = np.stack([np.isin(np.arange(256), list(c)) for c in (b"0123456789", bytes(range(65, 91)), bytes(range(97, 123)), b"+/_-")])
_KIND_OF = np.where(_KINDS.any(0), _KINDS.argmax(0), 2)  # letters beyond ASCII count as lower-case


def known_secrets(text: str, values: bool = False) -> list[tuple[int, int, str]]:
    """Start, end and kind of all pattern matches, by start and then in the order of ``PATTERNS``.

    With ``values``, the places are those of the secrets alone, without the keywords before them.
    """
    found = []
    lower = text.lower()
    for kind, (pattern, _, group, least) in PATTERNS.items():
        if kind == "assign" and not any(k in lower for k in KEYWORDS) or kind == "access" and "AKIA" not in text:
            continue
        # A run of one character class is as long at its first character as it gets, so short ones can be passed over at once.
        matches = re.finditer(r"[0-9a-f]{16,}", text) if kind == "hex" else _COMPILED[kind].finditer(text)
        found += [(*m.span(group if values else 0), kind) for m in matches if len(m[group]) >= least]
    return sorted(found, key=lambda s: (s[0], _ORDER[s[2]]))


_COMPILED = {kind: re.compile(p, flags) for kind, (p, flags, _, _) in PATTERNS.items()}
_ORDER = {kind: i for i, kind in enumerate([*PATTERNS, MODEL_KIND])}


@dataclass
class _Words:
    """The words of several texts, with their features and the lines they stand in."""

    start: np.ndarray
    end: np.ndarray
    row: np.ndarray
    features: np.ndarray  # words x kinds of feature
    lines: np.ndarray  # first word of each line, and the number of words
    line_hash: np.ndarray  # of the text of each line


def _words(data: np.ndarray, offsets: np.ndarray) -> _Words:
    start, end, first = T.word_spans(data, _SEPARATORS, offsets)
    n = len(start)
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    breaks = np.concatenate([[0], np.cumsum(_LINE_ENDS[data])])
    new = np.ones(n, bool)
    new[1:] = (row[1:] != row[:-1]) | (breaks[start[1:]] != breaks[start[:-1]])
    lines = np.append(np.flatnonzero(new), n)

    totals = [np.concatenate([[0], np.cumsum(k[data], dtype=np.int64)]) for k in _KINDS]
    size = end - start
    counts = [t[end] - t[start] for t in totals]
    shape = np.minimum(np.log2(np.maximum(size, 1)).astype(np.int64), 7)
    for c in counts:  # none, some, half, all but little
        shape = shape * 4 + np.where(c == 0, 0, 1 + np.minimum(2, 2 * c // np.maximum(size, 1)))
    # How often the kind of character changes within a word: seldom in language, often in random strings.
    kind = _KIND_OF[data]
    changes = np.concatenate([[0, 0], np.cumsum(kind[1:] != kind[:-1])])[: len(data) + 1]
    noise = np.minimum(np.log2(np.maximum(size, 1)).astype(np.int64), 4) * 5 + np.minimum((changes[end] - changes[np.minimum(start + 1, end)]) // 2, 4)
    noise = noise * 3 + (counts[0] > 0) + (counts[0] == size)
    # Features of the whole text: its length, and how common digits and signs are in it.
    length = np.diff(offsets)
    share = sum((totals[k][offsets[1:]] - totals[k][offsets[:-1]] for k in (0, 3))) / np.maximum(length, 1)
    file = np.minimum(np.log10(np.maximum(length, 1)).astype(np.int64), 6) * 4 + np.minimum(3, (share * 20).astype(np.int64))

    sums = T.prefix_sums(T.lower_ascii(data))
    word = T.span_hash(sums, start, end)
    line_hash = T.span_hash(sums, start[lines[:-1]], end[lines[1:] - 1]) if n else np.zeros(0, np.uint64)
    noise = noise.astype(np.uint64) + np.uint64(1)

    def near(values, step):
        out = np.zeros(n, np.uint64)
        if step < 0:
            out[-step:] = values[:step]
            out[np.minimum(lines[:-1, None] + np.arange(-step), n - 1)] = 0
        else:
            out[:-step] = values[step:]
            out[lines[1:] - 1] = 0
        return out

    code = shape.astype(np.uint64) + np.uint64(1)
    kinds = [noise, near(noise, -1), code, near(word, -1), near(word, -2), near(word, 1), near(code, -1), code << np.uint64(8) | file[row].astype(np.uint64), word] if n else []
    features = [(T.mix(T.mix(k) + np.uint64(i + 1)) >> np.uint64(64 - _BITS)).astype(np.int32) for i, k in enumerate(kinds)]
    return _Words(start, end, row, np.stack(features, 1) if n else np.zeros((0, N_FEATURES), np.int32), lines, line_hash)


def _by_step(lengths: np.ndarray):
    """Lines by falling length, and how many of them have a word at each step."""
    order = np.argsort(-lengths, kind="stable")
    rising = lengths[order][::-1]
    return order, len(lengths) - np.searchsorted(rising, np.arange(lengths.max(initial=0)), "right")


@dataclass(frozen=True)
class SecretTagger:
    weights: np.ndarray  # features x tags
    moves: np.ndarray  # tag x next tag
    shapes: np.ndarray  # whether a secret had a word of this irregularity (first kind of feature); others are outside

    def tag(self, words: _Words) -> np.ndarray:
        """The best tags of every line."""
        emitted = self.weights[words.features].sum(1)
        emitted[~self.shapes[words.features[:, 0]], 1:] = _BARRED
        tags = np.zeros(len(emitted), np.int8)
        if not len(emitted):
            return tags
        # Where no word's gain over "outside" can pay for the best moves, the whole line is outside.
        gain = max(0.0, float(self.moves.max() - self.moves[OUT, OUT]))
        hopeful = emitted[:, 1:].max(1) - emitted[:, OUT] + 2 * gain >= 0
        lines = np.flatnonzero(np.add.reduceat(hopeful, words.lines[:-1]))
        starts, lengths = words.lines[lines], np.diff(words.lines)[lines]
        order, active = _by_step(lengths)
        starts = starts[order]
        best = emitted[starts] + [0, 0, _BARRED]
        back = np.zeros((len(emitted), 3), np.int8)
        for t, k in enumerate(active[1:].tolist(), 1):
            paths = best[:k, :, None] + self.moves
            at = starts[:k] + t
            back[at] = paths.argmax(1)
            best[:k] = paths.max(1) + emitted[at]
        tag = best.argmax(1)
        for t in range(len(active) - 1, -1, -1):
            k = active[t]
            at = starts[:k] + t
            tags[at] = tag[:k]
            tag[:k] = back[at, tag[:k]]
        return tags


def fit_tagger(features: np.ndarray, tags: np.ndarray, lengths: np.ndarray, steps: int = 60, ridge: float = 1e-4) -> SecretTagger:
    """Maximise the likelihood of the tags of whole lines (forward-backward, Adam steps)."""
    weights, moves = np.zeros((_HIDDEN + 1, 3)), np.zeros((3, 3))
    barred = np.zeros((3, 3))
    barred[OUT, INSIDE] = _BARRED
    shapes = np.zeros(_HIDDEN + 1, bool)
    shapes[features[tags != OUT, 0]] = True
    if not len(tags) or not tags.any():
        weights[:, OUT] = 1.0  # nothing to learn from: everything is outside
        return SecretTagger(weights, barred, shapes)
    order, active = _by_step(lengths)
    starts = (np.cumsum(lengths) - lengths)[order]
    truth = np.eye(3)[tags]
    inner = np.ones(len(tags), bool)
    inner[np.cumsum(lengths) - 1] = False
    inner = np.flatnonzero(inner)  # words that another one follows
    seen = np.zeros((3, 3))
    np.add.at(seen, (tags[inner], tags[inner + 1]), 1)

    def total(x, axis=1):
        top = x.max(axis)
        return top + np.log(np.exp(x - np.expand_dims(top, axis)).sum(axis))

    # Start from how often tags follow each other, so that common words need not learn to stand for "outside".
    moves += np.log((seen + 0.1) / (seen + 0.1).sum(1, keepdims=True))
    state = [[np.zeros_like(p), np.zeros_like(p)] for p in (weights, moves)]
    for step in range(1, steps + 1):
        emitted, path = weights[features].sum(1), moves + barred
        forward, backward = np.empty_like(emitted), np.zeros_like(emitted)
        forward[starts] = emitted[starts] + [0, 0, _BARRED]
        for t, k in enumerate(active[1:].tolist(), 1):
            at = starts[:k] + t
            forward[at] = total(forward[at - 1][:, :, None] + path) + emitted[at]
        for t in range(len(active) - 1, 0, -1):
            at = starts[: active[t]] + t
            backward[at - 1] = total(path + (emitted[at] + backward[at])[:, None, :], 2)
        chance = forward + backward
        norm = total(chance)
        joint = forward[inner][:, :, None] + path + (emitted + backward)[inner + 1][:, None, :] - norm[inner][:, None, None]
        expected = np.exp(joint).sum(0)
        wrong = np.exp(chance - norm[:, None]) - truth
        slope = np.stack([np.bincount(features.ravel(), np.repeat(wrong[:, k], features.shape[1]), _HIDDEN + 1) for k in range(3)], 1)
        slope[_HIDDEN] = 0
        for p, g, (m, v) in zip((weights, moves), (slope / len(lengths) + ridge * weights, (expected - seen) / len(lengths)), state):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            p -= 0.2 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    return SecretTagger(weights, moves + barred, shapes)


def _training_lines(batches):
    """Features and tags of lines with known secrets, and of a share of the others."""
    for batch in batches:
        texts = batch.column("text").to_pylist()
        data, offsets = T.utf8(batch.column("text"))
        for first, end, part, cuts in T.runs(data, offsets):
            words = _words(part, cuts)
            tags = np.zeros(len(words.start), np.int8)
            for i in range(first, end):
                text = texts[i] or ""
                for a, b, _ in known_secrets(text, values=True):
                    a, b = (cuts[i - first] + len(text[:x].encode()) for x in (a, b))
                    inside = slice(np.searchsorted(words.end, a, "right"), np.searchsorted(words.start, b))
                    tags[inside] = np.where(tags[inside] == BEGIN, BEGIN, INSIDE)
                    if inside.start == 0 or tags[inside.start - 1] == OUT or tags[inside.start] == OUT:
                        tags[inside.start] = BEGIN
            tags[words.lines[:-1]] = np.where(tags[words.lines[:-1]] == INSIDE, BEGIN, tags[words.lines[:-1]])
            features = words.features.copy()
            for k in range(_OPEN, N_FEATURES):
                features[np.repeat(words.line_hash >> np.uint64(63 - k) & np.uint64(1) == 1, np.diff(words.lines)), k] = _HIDDEN
            plain = words.line_hash % np.uint64(PLAIN_LINES) == 0
            for a, b, chosen in zip(words.lines[:-1].tolist(), words.lines[1:].tolist(), plain.tolist()):
                if chosen or tags[a:b].any():
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([features[a:b].ravel()], pa.list_(pa.int32())), pa.array([tags[a:b].astype(np.int32)], pa.list_(pa.int32()))],
                        ["features", "tags"])


def train_tagger(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", max_rows: int = TRAINING_ROWS) -> SecretTagger:
    """Fit the field on the known secrets of at most ``max_rows`` texts."""
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").cast("string").alias("text"))
    # The sample is bounded by max_rows, so its ids can be broadcast.
    chosen = rows.select("id").where("id IS NOT NULL").distinct().orderBy(F.xxhash64("id"), "id").limit(max_rows)
    lines = rows.join(F.broadcast(chosen), "id", "left_semi").select("text").mapInArrow(_training_lines, "features array<int>, tags array<int>").toArrow()
    features, tags = (lines[c].combine_chunks() for c in ("features", "tags"))
    return fit_tagger(features.flatten().to_numpy().reshape(-1, N_FEATURES), tags.flatten().to_numpy().astype(np.int64), tags.value_lengths().to_numpy())


def _spans(column: pa.Array, tagger: SecretTagger) -> list[list[tuple[int, int, str]]]:
    """Start, end and kind of the secrets of each text."""
    spans = [known_secrets(t or "") for t in column.to_pylist()]
    data, offsets = T.utf8(column)
    for first, _, part, cuts in T.runs(data, offsets):
        words = _words(part, cuts)
        tags = tagger.tag(words)
        begins = np.flatnonzero(tags == BEGIN)
        ends = np.flatnonzero((tags != OUT) & (np.append(tags[1:], OUT) != INSIDE))
        for a, b in zip(begins.tolist(), ends.tolist()):
            row = words.row[a]
            raw = part[cuts[row] : words.end[b]].tobytes()
            start, end = len(raw[: words.start[a] - cuts[row]].decode()), len(raw.decode())
            if not any(x < end and start < y for x, y, _ in spans[first + row]):
                spans[first + row].append((start, end, MODEL_KIND))
    return [sorted(s, key=lambda s: (s[0], _ORDER[s[2]])) for s in spans]


def redact_secrets(text: Column, tagger: SecretTagger, mark: str = "[secret]") -> Column:
    """The text with every secret replaced by a mark; null stays null."""

    @F.arrow_udf("string")
    def redact(texts: pa.Array) -> pa.Array:
        out = []
        for t, spans in zip(texts.to_pylist(), _spans(texts, tagger)):
            parts, at = [], 0
            for start, end, _ in spans:
                if end > at:
                    parts += [t[at:start], mark] if start >= at else []
                    at = end
            out.append(t if t is None else "".join([*parts, t[at:]]))
        return pa.array(out, pa.string())

    return redact(text.cast("string"))


def find_secrets(docs: DataFrame, tagger: SecretTagger, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Secrets of every text.

    Returns one row per input row: the id and ``spans``, an array of start, end
    (code points, end exclusive) and kind, by start.  Pattern matches are all
    reported; spans of the random field only where they overlap none.  Null
    and empty texts have no spans.  Repeated rows give repeated results; other
    columns are not read.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").cast("string").alias("text"))

    @F.arrow_udf("array<struct<start: bigint, end: bigint, kind: string>>")
    def spans(texts: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())]))
        return pa.array([[dict(start=a, end=b, kind=k) for a, b, k in s] for s in _spans(texts, tagger)], kind)

    return rows.select(F.col("id").alias(id_col), spans("text").alias("spans"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and places of the secrets in every document."""
    docs = read_table(spark, data_dir, "documents")
    found = find_secrets(docs, train_tagger(docs))
    of = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    known = F.filter("spans", lambda s: s["kind"] != MODEL_KIND)
    return found.select("doc_id", *(of(k).alias(f"n_{k}") for k in PATTERNS), F.sha2(joined(known), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))
