"""Short license notices in documents, also where they are slightly misspelt.

Texts are lower-cased (ASCII) and reduced to words of letters and digits.
Fixed phrases are looked up as they stand.  Longer notices may differ in a few
characters: a notice that allows k edits is cut into k + 1 pieces, and by the
pigeonhole principle one of them stands unchanged in every acceptable copy.
Each piece found marks a window of text, in which the ``regex`` library's
bounded-error matching confirms the notice and counts its edits.
"""

from __future__ import annotations

from bisect import bisect_right

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from imageframe.session import read_table, ship_package

# Phrases that name a license, and its label.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Sentences that are typical of a license text or header, with their labels.
NOTICES = {
    "licensed under the apache license version 2 0": "apache-2.0",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "this program is free software you can redistribute it and or modify": "gpl",
    "under the terms of the gnu general public license": "gpl",
    "under the terms of the gnu lesser general public license": "lgpl",
    "under the terms of the gnu affero general public license": "agpl",
    "this source code form is subject to the terms of the mozilla public license": "mpl-2.0",
    "licensed under a creative commons attribution": "cc-by",
    "released under the mit license": "mit",
    "this is free and unencumbered software released into the public domain": "unlicense",
}

#: One edit is allowed for each so many characters of a notice.
CHARS_PER_EDIT = 12

_TO_WORDS = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256))


def _pieces(notice: bytes, count: int) -> list[tuple[bytes, int]]:
    cuts = [len(notice) * k // count for k in range(count + 1)]
    return [(notice[a:b], a) for a, b in zip(cuts[:-1], cuts[1:])]


class _Notice:
    def __init__(self, text: str, label: str):
        self.text, self.label = text.encode(), label
        self.edits = len(self.text) // CHARS_PER_EDIT
        self.pieces = _pieces(self.text, self.edits + 1)
        self.pattern = regex.compile(rb"(?b)(?:" + regex.escape(self.text) + rb"){e<=%d}" % self.edits)

    def find(self, words: bytes) -> list[tuple[int, int, int]]:
        """Non-overlapping copies in ``words``: start, end and number of edits."""
        windows = []
        for piece, offset in self.pieces:
            at = words.find(piece)
            while at >= 0:
                windows.append((max(0, at - offset - self.edits), at - offset + len(self.text) + self.edits))
                at = words.find(piece, at + 1)
        found: list[tuple[int, int, int]] = []
        for start, end in sorted(set(windows)):
            start = max(start, found[-1][1] if found else 0)
            if end - start >= len(self.text) - self.edits and (m := self.pattern.search(words, start, min(end, len(words)))):
                found.append((m.start(), m.end(), sum(m.fuzzy_counts)))
        return found


def _scan(phrases: dict[str, str], notices: dict[str, str]):
    fixed = [(b" " + p.encode() + b" ", label) for p, label in phrases.items()]

    def run(batches):
        fuzzy = [_Notice(t, label) for t, label in notices.items()]
        for batch in batches:
            out = []
            for text in batch.column("text").cast(pa.binary()).to_pylist():
                found = (text or b"").translate(_TO_WORDS).split()
                words = b" " + b" ".join(found) + b" "
                places, labels = [], set()
                for phrase, label in fixed:
                    at = words.find(phrase)
                    while at >= 0:
                        places.append(at)
                        labels.add(label)
                        at = words.find(phrase, at + 1)
                notes = [(*span, n) for n in fuzzy for span in n.find(words)]
                spaces = _Words(words) if places or notes else None
                spans = sorted((spaces.index(a), spaces.index(b - 1) + 1, n.label, edits) for a, b, edits, n in notes)
                closest = max((1 - edits / len(n.text) for _, _, edits, n in notes), default=0.0)
                at = sorted(spaces.index(p + 1) for p in places) if places else []
                out.append((len(found), at, sorted(labels), [dict(zip(("first", "end", "label", "edits"), s)) for s in spans],
                            1.0 if places else closest))
            columns = list(zip(*out)) if out else [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), *(pa.array(c, t) for c, t in zip(columns, _TYPES))], ["id", "n_words", "phrases", "phrase_labels", "notices", "score"])

    return run


class _Words:
    """Numbers the words of a text in which single spaces stand before, between and after them."""

    def __init__(self, words: bytes):
        self.spaces = [i for i, c in enumerate(words) if c == 32]

    def index(self, at: int) -> int:
        return max(0, bisect_right(self.spaces, at) - 1)


_TYPES = [pa.int64(), pa.list_(pa.int64()), pa.list_(pa.string()),
          pa.list_(pa.struct([("first", pa.int64()), ("end", pa.int64()), ("label", pa.string()), ("edits", pa.int32())])), pa.float64()]
_SCHEMA = ("n_words bigint, phrases array<bigint>, phrase_labels array<string>, "
           "notices array<struct<first: bigint, end: bigint, label: string, edits: int>>, score double")


def find_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES) -> DataFrame:
    """License phrases and notices of every text.

    Returns one row per input row: the id, ``n_words``, ``phrases`` (the word
    number at which each fixed phrase starts, ascending), ``phrase_labels``,
    ``notices`` (first word, end word, label and edits of each notice found)
    and ``score`` (1 for a fixed phrase, else the share of characters in which
    the closest notice agrees, 0 without any).  Null counts as empty, and an
    empty text has no words and no labels.  Repeated rows give repeated
    results; other columns are not read.
    """
    ship_package(docs.sparkSession)
    docs = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").cast("string").alias("text"))
    found = docs.mapInArrow(_scan(phrases, notices), f"id {docs.schema['id'].dataType.simpleString()}, {_SCHEMA}")
    return found.withColumnRenamed("id", id_col)


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licenses named in each document: number and range of the phrases, and all labels."""
    found = find_licenses(read_table(spark, data_dir, "documents"))
    every = F.array_sort(F.array_union("phrase_labels", F.array_distinct("notices.label")))
    return found.select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"),
        F.try_element_at("phrases", F.lit(1)).alias("first_word"), F.try_element_at("phrases", F.lit(-1)).alias("last_word"),
        F.concat_ws(",", "phrase_labels").alias("base_labels"), F.concat_ws(",", every).alias("labels"), "score", "notices")
