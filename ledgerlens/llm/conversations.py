"""Repair of damaged conversations at the lowest cost.

A repaired conversation is empty, or alternates between user and assistant, from a user turn
to an assistant turn, after at most one system turn. Each row is kept, given another role or
deleted, and empty turns are inserted where one is missing. The costs are in :data:`COSTS`;
a truncated row that stays costs 1 more.

The edits are a shortest path. A path's weight is one integer: its high digits are the cost,
and its low digits, of fixed width, spell the edits from the left, with zeros after the end.
So the plain minimum of integers finds the cheapest edits and, of equally cheap ones, the
first in alphabetical order. (Equally cheap paths to the same place always differ in a letter
before either ends: a path that continues another has inserted more turns.)
"""

from __future__ import annotations

import hashlib
from collections import deque
from collections.abc import Iterator
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
#: The digit of each letter, in alphabetical order; 0 stands after the end.
DIGITS = {letter: i for i, letter in enumerate(sorted(COSTS), 1)}
_LETTERS = " " + "".join(DIGITS)
_BITS = 3
#: Which initials may follow which; nothing has been written at the start.
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
COMPLETE = ("", "a")
ROLES = {"u": "user", "a": "assistant"}
#: From any state, the rest costs at most this much more than from another.
_CROSSING = 5
BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
WHITE = " \t\n\x0b\f\r"
COUNTS = ("gaps", BLANK, DUPLICATE, TRUNCATED, "illegal", "cost")
EDITS = "place long, edit string, cost int, fault string, turn long, role string, new_role string, text string"


class EditPaths:
    """The cheapest edits of the rows read so far, for each initial the repaired text may end with.

    ``best`` maps that initial to the path's weight and its number of letters. Letters on which
    all paths agree are final; :meth:`settled` takes them out, so that integers stay short.
    """

    def __init__(self, width: int = 48):
        self.width = width
        self.best = {"": (0, 0)}
        self._insert(self.best)

    def _offer(self, best: dict, end: str, path: tuple[int, int], letter: str, extra: int = 0) -> None:
        weight, used = path
        weight += (COSTS[letter] + extra) << (_BITS * self.width)
        weight += DIGITS[letter] << (_BITS * (self.width - used - 1))
        if end not in best or weight < best[end][0]:
            best[end] = weight, used + 1

    def _insert(self, best: dict) -> None:
        for _ in range(2):  # a third turn in a row would lead back to where the first one led
            for end, path in list(best.items()):
                for initial in FOLLOWS[end]:
                    if initial in ROLES:
                        self._offer(best, initial, path, INSERT)

    def read(self, initial: str, fault: str | None) -> None:
        """Go on by a row with this role initial and fault."""
        if max(used for _, used in self.best.values()) + 3 > self.width:
            self._widen()
        best: dict[str, tuple[int, int]] = {}
        extra = int(fault == TRUNCATED)
        for end, path in self.best.items():
            self._offer(best, end, path, DELETE)
            if fault in (BLANK, DUPLICATE):
                continue
            for following in FOLLOWS[end]:
                if following == initial:
                    self._offer(best, following, path, KEEP, extra)
                if following in ROLES:
                    self._offer(best, following, path, REROLE, extra)
        self._insert(best)
        limit = (min(best.values())[0] >> (_BITS * self.width)) + _CROSSING
        self.best = {end: path for end, path in best.items() if path[0] >> (_BITS * self.width) <= limit}

    def _widen(self) -> None:
        """Double the width of the letters."""
        low, more = _BITS * self.width, _BITS * self.width
        self.best = {end: (((w >> low) << (low + more)) + ((w & ((1 << low) - 1)) << more), used)
                     for end, (w, used) in self.best.items()}
        self.width *= 2

    def _spell(self, path: tuple[int, int]) -> str:
        weight, used = path
        return "".join(_LETTERS[(weight >> (_BITS * (self.width - i - 1))) & (2 ** _BITS - 1)] for i in range(used))

    def settled(self) -> str:
        """Take out and return the first letters, as far as all paths have them in common."""
        common = commonprefix([self._spell(path) for path in self.best.values()])
        low, shift = _BITS * self.width, _BITS * len(common)
        self.best = {end: (((w >> low) << low) + ((w << shift) & ((1 << low) - 1)), used - len(common))
                     for end, (w, used) in self.best.items()}
        return common

    def finish(self) -> str:
        """The remaining letters of the cheapest complete path."""
        return self._spell(min(self.best[end] for end in COMPLETE if end in self.best))


def _edited(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Rows ``(conversation, turn, role, text, fault)`` in order, to rows of :data:`EDITS`."""
    waiting: deque = deque()
    paths, current, before, place, last = EditPaths(), None, None, 0, ""

    def written(letters: str) -> Iterator[tuple]:
        nonlocal place, last
        for letter in letters:
            turn, role, text, fault = (None, None, "", None) if letter == INSERT else waiting.popleft()
            if letter == KEEP:
                new_role, last = role, role[0]
            elif letter == DELETE:
                new_role = None
            else:
                last = next(i for i in FOLLOWS[last] if i in ROLES)
                new_role = ROLES[last]
            cost = COSTS[letter] + (fault == TRUNCATED and letter != DELETE)
            yield *current, place, letter, cost, fault, turn, role, new_role, text
            place += 1

    for conversation, turn, role, text, fault in rows:
        if (conversation,) != current:
            if current:
                yield from written(paths.finish())
            paths, current, before, place, last = EditPaths(), (conversation,), None, 0, ""
        if (turn, role, text) == before and fault != BLANK:
            fault = DUPLICATE
        before = turn, role, text
        waiting.append((turn, role, text, fault))
        paths.read(role[:1], fault)
        if len(waiting) % 16 == 0:
            yield from written(paths.settled())
    if current:
        yield from written(paths.finish())


def _tuples(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 2000) -> Iterator[pa.RecordBatch]:
    """Rows in batches of at most ``size`` rows and about 8 million characters."""
    held, chars = [], 0
    for row in rows:
        held.append(row)
        chars += len(row[-1])
        if len(held) >= size or chars > 8_000_000:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held, chars = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def with_faults(rows: DataFrame) -> DataFrame:
    """Add each row's first ``fault``, or null.

    A row is blank without any character but white space, a duplicate if an earlier turn of the
    conversation has its role and text, and truncated if it does not end with ``.``, ``!`` or
    ``?``. Equal rows of the same turn are told apart later, when they stand side by side.
    """
    rows = rows.withColumn("digest", F.md5(F.concat_ws("\0", "role", "text")))
    moment = F.struct(F.col("turn").isNotNull(), F.col("turn"))  # null turns come first
    repeated = rows.groupBy(F.col("conversation").alias("of"), F.col("digest").alias("same")).agg(
        F.min(moment).alias("first"), F.count(F.lit(1)).alias("times")).where("times > 1")
    text = F.rtrim("text", F.lit(WHITE))
    fault = (
        F.when(text == "", BLANK).when(moment > F.col("first"), DUPLICATE)
        .when(~F.right(text, F.lit(1)).isin(".", "!", "?"), TRUNCATED))
    return rows.join(repeated, F.col("conversation").eqNullSafe(F.col("of")) & (F.col("digest") == F.col("same")), "left").select(
        "conversation", "turn", "role", "text", fault.alias("fault"))


def repair(conversations: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
           text_col: str = "text") -> DataFrame:
    """Every edit that repairs the conversations, one row for each.

    Columns: the id column, ``place`` (of the edit in its conversation, from 0), ``edit`` (K, R,
    D or I), ``cost``, ``fault`` (see :func:`with_faults`), ``turn``, ``role`` (before the
    repair), ``new_role`` and ``text``. The repaired conversation is the rows with a ``new_role``.

    Rows are taken by turn, null turns first, and by role and text within a turn. A null role or text
    counts as one space. Rows with a null id are one conversation; an empty table gives no edits,
    and other columns are not read. Conversations pass through tasks in order and whole, but only
    rows whose edit is still open are held, so a conversation may have any length.
    """
    rows = with_faults(conversations.select(
        F.col(id_col).alias("conversation"), F.col(turn_col).cast("long").alias("turn"),
        F.coalesce(role_col, F.lit(" ")).alias("role"), F.coalesce(text_col, F.lit(" ")).alias("text")))
    ordered = rows.repartition("conversation").sortWithinPartitions(
        "conversation", F.asc_nulls_first("turn"), "role", "text")
    columns = f"{rows.schema['conversation'].dataType.simpleString()}, {EDITS}"
    schema = rows.sparkSession.createDataFrame([], f"`{id_col}` {columns}").schema

    def edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        yield from _batches(_edited(_tuples(batches)), to_arrow_schema(schema))

    return ordered.mapInArrow(edit, schema)


def summarize(edits: DataFrame) -> DataFrame:
    """One row for each conversation of :func:`repair`'s result, which must be passed on directly.

    Columns: the id column, ``gaps`` (turn numbers missing between the first and the last),
    ``blank``, ``duplicate`` and ``truncated`` (rows with that fault), ``illegal`` (neighbours
    whose roles may not follow each other), ``cost``, ``audit`` (the letters of all edits) and
    ``repaired_sha256`` (of the repaired ``role:text`` lines). A conversation's edits are read in
    order, as the task that made them hands them on; no more than its letters is held.
    """
    id_field = edits.schema[0]
    schema = edits.sparkSession.createDataFrame(
        [], f"`{id_field.name}` {id_field.dataType.simpleString()}, " + "".join(f"{c} long, " for c in COUNTS)
        + "repaired_sha256 string, audit string").schema

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        current = None
        for conversation, place, letter, cost, fault, turn, role, new_role, text in _tuples(batches):
            if place == 0:
                if current:
                    yield *current, *total.values(), digest.hexdigest(), "".join(audit)
                current, total, digest, audit = (conversation,), dict.fromkeys(COUNTS, 0), hashlib.sha256(), []
                last_turn = last_role = None
                started = False
            audit.append(letter)
            total["cost"] += cost
            if fault:
                total[fault] += 1
            if letter != INSERT:
                if last_role is not None and last_role + role[:1] not in ("su", "ua", "au"):
                    total["illegal"] += 1
                last_role = role[:1]
                if turn is not None:
                    if last_turn is not None:
                        total["gaps"] += max(0, turn - last_turn - 1)
                    last_turn = turn
            if new_role is not None:
                digest.update((f"\n{new_role}:{text}" if started else f"{new_role}:{text}").encode("utf-8", "surrogatepass"))
                started = True
        if current:
            yield *current, *total.values(), digest.hexdigest(), "".join(audit)

    def summary(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        yield from _batches(rows(batches), to_arrow_schema(schema))

    return edits.mapInArrow(summary, schema)


def repair_report(conversations: DataFrame, ids: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """:func:`summarize` for all ``ids``, also those of which no row is left."""
    found = summarize(repair(conversations, id_col))
    wanted = ids.select(id_col).distinct()
    return wanted.join(found, wanted[id_col].eqNullSafe(found[id_col]), "left").select(
        wanted[id_col], *[F.coalesce(c, F.lit(0)).alias(c) for c in COUNTS],
        F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("repaired_sha256"))
