"""Token counts under a unigram vocabulary, shared over common prefixes.

A unigram tokenizer splits a word into the pieces whose scores sum highest. For a
count only the forward pass is needed, and its value at a position depends on the
letters before it alone. So the distinct words of a batch are taken in order, each
goes on where it parts from the one before, and its count serves every occurrence.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.llm.memory import WordMemory

_SPACE = "▁"
_WORKER_COUNTERS: dict[str, UnigramCounter] = {}


def vocabulary_scores(path: str) -> dict[str, float]:
    """Pieces of a SentencePiece file with log probabilities.

    A unigram model's own scores are used. A BPE model orders its pieces by merge
    instead; their probabilities are then taken to fall with the order as in Zipf's law.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    real = [i for i in range(model.get_piece_size())
            if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    scores = {model.id_to_piece(i): model.get_score(i) for i in real}
    if all(s == int(s) for s in scores.values()):  # merge order, not log probabilities
        total = math.log(sum(1 / (k + 1) for k in range(len(scores))))
        ordered = sorted(scores, key=lambda p: -scores[p])
        scores = {p: -math.log(k + 1) - total for k, p in enumerate(ordered)}
    return scores


class PieceEndings(dict):
    """For a text, its longest ending that begins a piece, and the pieces it ends with as (length, score).

    Asked with such an ending and the next letter, it walks through words letter by letter. Answers are
    remembered, so the vocabulary is searched once for an ending and not at every place where it stands.
    """

    def __init__(self, scores: dict[str, float], max_answers: int = 300_000):
        super().__init__()
        self.scores = scores
        self.max_answers = max_answers
        self.beginnings = {piece[:i] for piece in scores for i in range(1, len(piece) + 1)}

    def __missing__(self, text: str) -> tuple[str, tuple[tuple[int, float], ...]]:
        if len(self) >= self.max_answers:
            self.clear()
        endings = [text[i:] for i in range(len(text))]
        open_piece = next((e for e in endings if e in self.beginnings), "")
        self[text] = open_piece, tuple((len(e), self.scores[e]) for e in endings if e in self.scores)
        return self[text]


class UnigramCounter:
    """Counts the pieces of words."""

    def __init__(self, scores: dict[str, float]):
        self.endings = PieceEndings(scores)
        self.unknown = min(scores.values(), default=0.0) - 10.0
        self.cache = WordMemory(150_000_000)

    def _learn(self, words: Iterable[str]) -> None:
        endings, unknown = self.endings, self.unknown
        # Of the first d letters: score and number of pieces of the best split, and the piece begun at their end.
        scores, counts, begun = [0.0], [0], [""]
        last = ""
        for word in sorted(words):
            text = _SPACE + word
            shared = 0
            for letter, other in zip(text, last):
                if letter != other:
                    break
                shared += 1
            del scores[shared + 1:], counts[shared + 1:], begun[shared + 1:]
            open_piece = begun[-1]
            for letter in text[shared:]:
                open_piece, pieces = endings[open_piece + letter]
                # A letter that no piece holds is written as its UTF-8 bytes.
                size = 1 if letter < "\x80" else len(letter.encode("utf-8", "surrogatepass"))
                best, count = scores[-1] + unknown * size, counts[-1] + size
                for length, score in pieces:
                    score += scores[-length]
                    if score > best or score == best and counts[-length] + 1 < count:
                        best, count = score, counts[-length] + 1
                scores.append(best)
                counts.append(count)
                begun.append(open_piece)
            self.cache[word] = counts[-1]
            last = text

    def count(self, texts: Iterable[str | None], block: int = 256) -> Iterator[tuple[int, int]]:
        """(words, tokens) of each text; words are parted by white space, null texts have none."""
        texts = list(texts)
        for i in range(0, len(texts), block):
            parts = [t.split() if t else [] for t in texts[i:i + block]]
            self._learn(self.cache.missing(set().union(*parts)))
            for words in parts:
                yield len(words), sum(map(self.cache.__getitem__, words))


def worker_counter(path: str) -> UnigramCounter:
    """The counter of this Python worker for ``path``; its memory outlives a task."""
    if path not in _WORKER_COUNTERS:
        _WORKER_COUNTERS[path] = UnigramCounter(vocabulary_scores(path))
    return _WORKER_COUNTERS[path]


def count_tokens(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``n_words`` and ``n_tokens`` of every row; null and empty texts have 0.

    Other columns of ``docs`` are ignored, repeated rows are counted each.
    """
    schema = T.StructType([T.StructField("doc_id", docs.schema[id_col].dataType),
                           T.StructField("n_words", T.LongType()), T.StructField("n_tokens", T.LongType())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = worker_counter(vocabulary)
        for batch in batches:
            found = list(counter.count(batch.column(1).to_pylist()))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([w for w, _ in found], pa.int64()),
                 pa.array([t for _, t in found], pa.int64())], names=schema.names)

    return docs.select(F.col(id_col), F.col(text_col)).mapInArrow(count, schema)
