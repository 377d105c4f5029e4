"""Multi-keyword substring search in one pass per text.

Testing every keyword with ``contains`` costs one scan of the text per keyword.
This vectorized helper finds all keywords of a fixed list in a single scan with
an Aho-Corasick automaton (built once per Python worker) and returns how many of
each group occur. Scoring and choosing stay in Spark expressions over these
small arrays. Texts are lower-cased by Spark before the call, so case rules are
the JVM's.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import arrow_udf


def keyword_counts(groups: Sequence[Sequence[str]]):
    """A UDF: text column -> array<int>, the number of distinct keywords of each group found."""
    members: dict[str, list[int]] = {}
    for i, keywords in enumerate(groups):
        for word in set(keywords):
            members.setdefault(word, []).append(i)
    size = len(groups)
    state: dict[str, object] = {}

    def automaton():
        if "auto" not in state:
            import ahocorasick
            auto = ahocorasick.Automaton()
            for word in members:
                auto.add_word(word, word)
            auto.make_automaton()
            state["auto"] = auto
        return state["auto"]

    @arrow_udf("array<int>")
    def counts(texts: pa.Array) -> pa.Array:
        found = [0] * (len(texts) * size)
        if members:
            search = automaton().iter
            for row, text in enumerate(texts.to_pylist()):
                if text:
                    for word in {word for _, word in search(text)}:
                        for i in members[word]:
                            found[row * size + i] += 1
        ends = np.arange(len(texts) + 1, dtype=np.int32) * size
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(found, pa.int32()))

    return counts
