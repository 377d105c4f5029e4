"""License scan: exact license names, and short notices found in spite of small edits.

A notice with at most k edits keeps at least one of any k + 1 parts unchanged, so
exact search for the parts finds every candidate. Only the text around a candidate
is then matched with bounded errors. Words are runs of letters and digits; A-Z is
lower-cased, and all other ASCII characters part words.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: License names that are looked for word by word, with their labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Opening words of common notices, with their labels.
NOTICES = {
    "licensed under the gnu general public license": "gpl",
    "under the terms of the gnu general public license": "gpl",
    "under the terms of the gnu lesser general public license": "lgpl",
    "licensed under the apache license version 2 0": "apache",
    "released under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "licensed under a creative commons attribution": "cc-by",
    "subject to the terms of the mozilla public license": "mpl",
    "this is free and unencumbered software released into the public domain": "unlicense",
}

_KEPT = (string.digits + string.ascii_lowercase).encode()
_TO_WORDS = bytes(b if b in _KEPT or b > 127 else b + 32 if 65 <= b <= 90 else 32 for b in range(256))


@dataclass
class Span:
    """A notice found: its label, first word, number of words and edits."""

    label: str
    word: int
    words: int
    edits: int
    length: int


class NoticeFinder:
    """Finds ``notices`` with at most one edit per ``letters_per_edit`` letters."""

    def __init__(self, notices: dict[str, str], letters_per_edit: int = 12):
        import regex

        self.notices = []
        self.seeds: list[tuple[bytes, int, int]] = []
        for notice, label in notices.items():
            raw = notice.encode()
            edits = len(raw) // letters_per_edit
            pattern = regex.compile(b"(?e)(?:%b){e<=%d}" % (regex.escape(raw), edits))
            bounds = [round(i * len(raw) / (edits + 1)) for i in range(edits + 2)]
            self.seeds += [(raw[a:b], a, len(self.notices)) for a, b in zip(bounds, bounds[1:])]
            self.notices.append((raw, label, edits, pattern))

    def find(self, words: bytes) -> list[Span]:
        """Spans in ``words`` (normalised, single spaces, one space at each end)."""
        windows: dict[int, list[list[int]]] = {}
        for seed, offset, k in self.seeds:
            raw, _, edits, _ = self.notices[k]
            at = words.find(seed)
            while at >= 0:
                windows.setdefault(k, []).append([max(0, at - offset - edits), at - offset + len(raw) + edits])
                at = words.find(seed, at + 1)
        spans = []
        for k, found in windows.items():
            raw, label, _, pattern = self.notices[k]
            found.sort()
            joined = found[:1]
            for a, b in found[1:]:  # overlapping windows are searched once
                if a <= joined[-1][1]:
                    joined[-1][1] = max(joined[-1][1], b)
                else:
                    joined.append([a, b])
            for a, b in joined:
                for m in pattern.finditer(words, a, b):
                    spans.append(Span(label, words.count(b" ", 0, m.start() + (words[m.start()] == 32)) - 1,
                                      len(m.group().split()), sum(m.fuzzy_counts), len(raw)))
        return sorted(spans, key=lambda s: (s.word, s.label))


def normal_words(text: str | None) -> bytes:
    """The words of a text with one space before, between and after them."""
    return b" " + b"".join(w + b" " for w in (text or "").encode().translate(_TO_WORDS).split())


def phrase_places(words: bytes) -> list[tuple[int, str]]:
    """(first word, label) of every place where a phrase of :data:`PHRASES` stands."""
    places = []
    for phrase, label in PHRASES.items():
        wanted = b" " + phrase.encode() + b" "
        at = words.find(wanted)
        while at >= 0:
            places.append((words.count(b" ", 0, at), label))
            at = words.find(wanted, at + 1)
    return sorted(places)


def scan_licenses(docs: DataFrame, notices: dict[str, str] | None = None, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """Scan every whole text; one row per input row, other columns are ignored.

    Columns: ``doc_id``, ``n_words``, ``places`` (exact phrases: first word and label),
    ``notices`` (edited notices: label, first word, words, edits and ``similarity``, one
    less the share of edited letters). Null and empty texts have no words and no finds.
    """
    place = T.StructType([T.StructField("word", T.LongType()), T.StructField("label", T.StringType())])
    notice = T.StructType([T.StructField("label", T.StringType()), T.StructField("word", T.LongType()),
                           T.StructField("words", T.LongType()), T.StructField("edits", T.LongType()),
                           T.StructField("similarity", T.DoubleType())])
    schema = T.StructType([
        T.StructField("doc_id", docs.schema[id_col].dataType), T.StructField("n_words", T.LongType()),
        T.StructField("places", T.ArrayType(place)), T.StructField("notices", T.ArrayType(notice)),
    ])
    arrow_place = pa.struct([("word", pa.int64()), ("label", pa.string())])
    arrow_notice = pa.struct([("label", pa.string()), ("word", pa.int64()), ("words", pa.int64()),
                              ("edits", pa.int64()), ("similarity", pa.float64())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = NoticeFinder(NOTICES if notices is None else notices)
        for batch in batches:
            counts, exact, fuzzy = [], [], []
            for text in batch.column(1):
                words = normal_words(text.as_py())
                counts.append(words.count(b" ") - 1)
                exact.append([{"word": w, "label": name} for w, name in phrase_places(words)])
                fuzzy.append([{"label": s.label, "word": s.word, "words": s.words, "edits": s.edits,
                               "similarity": 1 - s.edits / s.length} for s in finder.find(words)])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(exact, pa.list_(arrow_place)),
                 pa.array(fuzzy, pa.list_(arrow_notice))], names=schema.names)

    return docs.select(F.col(id_col), F.col(text_col)).mapInArrow(scan, schema)


def license_summary(found: DataFrame) -> DataFrame:
    """One line per scanned document: ``n_words``, ``n_base`` exact places, ``first_word``
    and ``last_word`` they start at (null without any), ``base_labels``, ``labels`` with those
    of edited notices too (sorted, comma-joined), and ``score``: 1 with an exact place, else
    the similarity of the closest notice, else 0."""
    base, near = F.col("places.label"), F.col("notices.label")
    return found.select(
        "doc_id", "n_words",
        F.size("places").cast("long").alias("n_base"),
        F.array_min("places.word").alias("first_word"), F.array_max("places.word").alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(base)), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(base, near)), ",").alias("labels"),
        F.when(F.size("places") > 0, 1.0)
        .otherwise(F.coalesce(F.array_max("notices.similarity"), F.lit(0.0))).alias("score"),
    )
