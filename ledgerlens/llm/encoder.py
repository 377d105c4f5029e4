"""Encoding whole texts with a public tokenizer file, one distinct word at a time.

A BPE tokenizer never merges across a space, so a text is cut before its spaces
and, if the tokenizer parts them too, between letters, punctuation and line ends.
Each distinct chunk is encoded once per Python worker by the ``tokenizers``
library, and a text's ids are the joined ids of its chunks. The result equals
encoding the text as a whole; texts in which that could differ (a space between
other white space) go to the library undivided.
"""

from __future__ import annotations

import os
import re
import string
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

#: White space, a space, and white space again or the end: the run could form one token.
_RUN = re.compile(r" (?<=\s )(?!\S)")
#: A word of Latin letters, which may have a space before it, and punctuation without an apostrophe.
_WORD = re.compile(r"( ?[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u00ff]+)([!-&(-/:-@\[-`{-~]*)")
#: What an encoder may remember by default.
WORD_BYTES = 320_000_000
_SAMPLES = ("word", " word", "Überraschung,", "DÉJÀ***", "straße!?", "naïveté...")
_LETTER, _MARK, _LINE_END, _SPACE = 1, 2, 3, 4  # kinds of bytes between which a text may be cut
_WORKER_ENCODERS: dict[tuple[str, int], ChunkEncoder] = {}


def tokenizer_path(file_name: str, folder: str | None = None) -> str:
    """The path of a tokenizer file in ``folder``, by default ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], file_name)


def _printable_bytes() -> dict[int, str]:
    """Byte-level BPE writes bytes as letters: printable ones as themselves, the rest from U+0100 on."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


_SHOWN = _printable_bytes()


def _blocks(texts: list[str], size: int) -> Iterator[list[str]]:
    """Runs of texts that close when they reach ``size`` characters."""
    held, chars = [], 0
    for text in texts:
        held.append(text)
        chars += len(text)
        if chars >= size:
            yield held
            held, chars = [], 0
    if held:
        yield held


def _gathered(found: list[bytes], places: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ids of the chunks ``found[places]`` in a row, and where each text's begin and end."""
    sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
    starts = np.cumsum(sizes) - sizes
    size = sizes[places]
    ends = np.concatenate([[0], np.cumsum(size)])
    kind = np.int32 if max(ends[-1], sizes.sum()) < 1 << 31 else np.int64
    at = np.repeat((starts[places] - ends[:-1]).astype(kind), size)
    at += np.arange(ends[-1], dtype=kind)
    return np.frombuffer(b"".join(found), "<u4")[at], ends[offsets]


class ChunkEncoder:
    """Texts to token ids, as little-endian unsigned 32-bit integers.

    ``max_bytes`` bounds the memory of the chunks remembered, about 200 bytes each; when it is
    passed the memory starts anew, which costs time and changes no result. Chunks of over
    ``longest`` characters, such as indented source code, are not remembered.
    """

    def __init__(self, path: str, max_bytes: int = WORD_BYTES, longest: int = 64):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        self.max_bytes = max_bytes
        self.longest = longest
        self.cache: dict[str, bytes] = {}
        self.held_bytes = 0
        added = self.tokenizer.get_added_tokens_decoder()
        self.special = [t.content for t in added.values()]
        # An added token ends whatever stands before it, so it can part chunks in one call.
        self.mark_id, mark = next(iter(added.items()))
        self.mark = mark.content
        # Does white space before a word change the word's ids?
        a, b = (self._whole(x) for x in ("a", " a"))
        self.keeps_space = a != b
        # Does capital A give the ids of small a?
        self.lowers = self._whole("A") == a
        self.kinds = self._byte_kinds()
        self.model = self.tokenizer.model
        self.splits_words = all(self._word(*_WORD.fullmatch(w).groups()) == self._whole(w) for w in _SAMPLES)
        self.cache.clear()

    def _whole(self, text: str) -> bytes:
        found = self.tokenizer.encode_batch_fast([text], add_special_tokens=False)  # without offsets
        return np.array(found[0].ids, dtype="<u4").tobytes()

    def _byte_kinds(self) -> np.ndarray:
        """The kind of each byte, 0 for those beside which a text is not cut."""
        kinds = np.zeros(256, np.uint8)
        kinds[ord(" ")] = _SPACE
        before, parts = kinds.copy(), self.tokenizer.pre_tokenizer
        # An apostrophe may belong to the letters after it, and an added token stays whole.
        marks = [m for m in string.punctuation if m != "'" and not any(m in s for s in self.special)]
        kinds[[ord(c) for c in string.ascii_letters]] = _LETTER
        kinds[[ord(m) for m in marks]] = _MARK
        kinds[ord("\n")] = _LINE_END
        self.kinds = kinds
        for m in marks:
            text = f"ab{m}cd{m}\n\n{m}ef {m}\ngh\n\nij\n"
            chunks = self._cut([text])[0].to_pylist()
            if parts is None or [w for c in chunks for w, _ in parts.pre_tokenize_str(c)] != [
                    w for w, _ in parts.pre_tokenize_str(text)]:
                return before
        return kinds

    def _cut(self, texts: list[str]) -> tuple[pa.StringArray, np.ndarray]:
        """The chunks of all texts in a row, and where each text's begin and end."""
        written = pa.array(texts, pa.string())
        _, offsets, data = written.buffers()
        ends = np.frombuffer(offsets, np.int32)[:len(texts) + 1]
        data = data or pa.py_buffer(b"")
        kinds = self.kinds[np.frombuffer(data, np.uint8)[:ends[-1]]]
        before, here = kinds[:-1], kinds[1:]
        cut = np.ones(len(kinds) + 1, bool)
        cut[1:-1] = (here == _SPACE) | (before != here) & (before != 0) & (before != _SPACE) & (here != 0)
        # The last line end before a word of the same text stands alone; those before it form one run.
        alone = (here[:-1] == _LINE_END) & ((here[1:] == _LETTER) | (here[1:] == _MARK))
        alone[ends[(ends > 1) & (ends < len(kinds))] - 2] = False
        cut[1:-2] |= alone
        cut[ends] = True
        cuts = np.flatnonzero(cut).astype(np.int32)
        return pa.StringArray.from_buffers(len(cuts) - 1, pa.py_buffer(cuts), data), np.searchsorted(cuts, ends)

    def _piece(self, piece: str) -> bytes:
        shown = piece.replace(" ", _SHOWN[32]) if piece.isascii() else piece.encode().decode("latin-1").translate(_SHOWN)
        return array("I", [token.id for token in self.model.tokenize(shown)]).tobytes()

    def _word(self, word: str, marks: str) -> bytes:
        """A word and the punctuation after it are separate to the tokenizer, so its merges run on each alone."""
        if self.lowers:
            word = word.lower()
        if not self.keeps_space:
            word = word.lstrip(" ")
        return self._piece(word) + self._piece(marks) if marks else self._piece(word)

    def _learn(self, chunks: list[str]) -> None:
        plain = []
        for c in chunks:
            word = _WORD.fullmatch(c) if self.splits_words else None
            if word:
                self.cache[c] = self._word(*word.groups())
            elif any(s in c for s in self.special):
                self.cache[c] = self._whole(c)
            else:
                plain.append(c)
        if plain:
            ids = np.frombuffer(self._whole(self.mark.join(plain)), dtype="<u4")
            cuts = np.flatnonzero(ids == self.mark_id)
            raw = ids.tobytes()
            starts, ends = [0, *((cuts + 1) * 4).tolist()], [*(cuts * 4).tolist(), len(raw)]
            self.cache.update(zip(plain, [raw[i:j] for i, j in zip(starts, ends)]))

    def encode(self, texts: Iterable[str | None], block: int = 8_000_000) -> Iterable[bytes]:
        """The ids of each text in turn; a null text has none. About ``block`` characters are encoded at a time."""
        for some in _blocks([t or "" for t in texts], block):
            undivided = {k for k, t in enumerate(some) if self.keeps_space and _RUN.search(t)}
            chunks, bounds = self._cut(["" if k in undivided else t for k, t in enumerate(some)])
            places = chunks.dictionary_encode()
            distinct = places.dictionary.to_numpy(zero_copy_only=False).tolist()
            missing = [c for c in distinct if c not in self.cache]
            self._learn(missing)
            found = list(map(self.cache.__getitem__, distinct))
            self._forget(missing)
            ids, ends = _gathered(found, places.indices.to_numpy(), bounds)
            for k, (start, end) in enumerate(zip(ends.tolist(), ends[1:].tolist())):
                yield self._whole(some[k]) if k in undivided else ids[start:end].tobytes()

    def _forget(self, learned: list[str]) -> None:
        """Drop long chunks, and all of them once they take too much memory."""
        for c in learned:
            if len(c) > self.longest:
                del self.cache[c]
            else:
                self.held_bytes += 150 + 2 * len(c) + len(self.cache[c])
        if self.held_bytes > self.max_bytes:
            self.cache.clear()
            self.held_bytes = 0


def worker_encoder(path: str, max_bytes: int = WORD_BYTES) -> ChunkEncoder:
    """The encoder of this Python worker for ``path``; its memory outlives a task."""
    key = path, max_bytes
    if key not in _WORKER_ENCODERS:
        _WORKER_ENCODERS[key] = ChunkEncoder(path, max_bytes)
    return _WORKER_ENCODERS[key]
