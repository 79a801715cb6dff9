"""Repair the structure of chat conversations with the cheapest edits.

A sound conversation is empty, or an optional system turn followed by pairs of
a user and an assistant turn.  Roles count by their initial.  Each turn is kept,
given the other role or deleted, and empty turns may be inserted.  Blank and
repeated turns have to go; a turn that stays although it breaks off costs extra.

The cheapest way is found as a shortest path over (turn, state of the grammar),
with one integer as the weight of a path.  Its high digits carry the cost.  Below
them every turn has a field of fixed width, which holds the initials of the edits
made there, padded with zeros at its end.  The smallest integer therefore is the
cheapest repair and, of several, the one whose initials come first in order.
After ``BLOCK`` turns the fields are read off and replaced by their rank among
the paths still open, so that integers stay short however long a conversation is.

Conversations are sorted by Spark and pass through a task turn by turn.  A task
holds one batch of turns, a digest of each different turn and the initials of the
edits, never a conversation's texts.

Null roles and texts count as one blank, null turn numbers come first, and a null
``conv_id`` is a conversation of its own.  Turns with the same number are taken in
order of role and text, so repeated rows are repeated turns.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heatnet.llm.common import BATCH_BYTES, in_small_batches, slices

BLANKS = b" \t\n\x0b\f\r"
START, SYSTEM, USER, ASSISTANT = range(4)
ROLES = {USER: b"user", ASSISTANT: b"assistant"}
REPLY = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
INITIALS = {(START, b"s"): SYSTEM, **{(state, b"ua"[to - USER : to - USER + 1]): to for state, to in REPLY.items()}}
LETTERS = "\0DIKR"
LETTER_BITS = 3
MOST_INSERTS = 2  # in one gap; more would only add whole pairs
FIELD_BITS = LETTER_BITS * (MOST_INSERTS + 1)
BLOCK = 64
RANK_BITS = 2
COST_AT = BLOCK * FIELD_BITS + RANK_BITS

SUMMARY = (
    "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, "
    "cost long, audit string, repaired_sha256 string"
)
TURNS = "conv_id long, place long, edit string, role string, text string"


@dataclass(frozen=True)
class Costs:
    """What each edit costs, and what a turn that breaks off adds if it stays."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5


def _field(letters: str) -> int:
    """The initials of one turn's edits as a number of fixed width, the first in the highest digit."""
    value = 0
    for letter in letters.ljust(MOST_INSERTS + 1, "\0"):
        value = value << LETTER_BITS | LETTERS.index(letter)
    return value


@lru_cache(maxsize=None)
def _steps(initial: bytes, fault: str | None, costs: Costs) -> list[tuple[int, int, int, int, tuple[bytes, ...], bytes | None]]:
    """``(state before, state after, cost, field, inserted roles, role that stays)`` of the best edits at one turn.

    An ``initial`` of ``b""`` stands for the end, where turns can only be inserted.
    The role that stays is ``None`` for a deleted turn and empty for the turn's own.
    """
    best = {}
    for before in range(4):
        state, inserted = before, ()
        for n in range(MOST_INSERTS + 1):
            extra = costs.truncated if fault == "truncated" else 0
            ways = [("D", state, costs.delete, None)] if initial else [("", state, 0, None)]
            if initial and fault not in ("blank", "duplicate"):
                ways.append(("R", REPLY[state], costs.rerole + extra, ROLES[REPLY[state]]))
                if (state, initial) in INITIALS:
                    ways.append(("K", INITIALS[state, initial], extra, b""))
            for letter, after, cost, role in ways:
                way = (cost + n * costs.insert, _field("I" * n + letter), inserted, role)
                if (before, after) not in best or way[:2] < best[before, after][:2]:
                    best[before, after] = way
            state = REPLY[state]
            inserted += (ROLES[state],)
    return [(*states, *way) for states, way in best.items()]


class _Path:
    """The cheapest edits of one conversation so far, for each state of the grammar they can end in."""

    def __init__(self, costs: Costs):
        self.costs = costs
        self.weights = {START: 0}
        self.digests = {START: hashlib.sha256()}
        self.audits = [None]  # by rank: (initials before this block, initials)
        self.turns = 0

    def add(self, initial: bytes, fault: str | None, role: bytes = b"", text: bytes = b"") -> None:
        at = (BLOCK - 1 - self.turns) * FIELD_BITS
        best = {}
        for before, after, cost, field, inserted, stays in _steps(initial, fault, self.costs):
            if before in self.weights:
                weight = self.weights[before] + (cost << COST_AT) + (field << at)
                if after not in best or weight < best[after][0]:
                    best[after] = weight, before, inserted, stays
        digests = {}
        for after, (_, before, inserted, stays) in best.items():
            digest = self.digests[before]
            if inserted or stays is not None:
                digest, mark = digest.copy(), b"" if before == START else b"\n"
                for new in inserted:
                    digest.update(mark + new + b":")
                    mark = b"\n"
                if stays is not None:
                    digest.update(mark + (stays or role) + b":")
                    digest.update(text)
            digests[after] = digest
        self.weights, self.digests = {after: way[0] for after, way in best.items()}, digests
        self.turns += 1
        if self.turns == BLOCK:
            self._read_off()

    def _read_off(self) -> None:
        """Put the block's initials aside and leave in each weight its cost and its rank by all initials so far."""
        in_order = sorted(self.weights, key=lambda state: self.weights[state] & ((1 << COST_AT) - 1))
        audits = []
        for rank, state in enumerate(in_order):
            weight = self.weights[state]
            digits = (weight >> LETTER_BITS * n & (1 << LETTER_BITS) - 1 for n in range(BLOCK * FIELD_BITS // LETTER_BITS - 1, -1, -1))
            earlier = self.audits[weight >> BLOCK * FIELD_BITS & (1 << RANK_BITS) - 1]
            audits.append((earlier, "".join(LETTERS[d] for d in digits if d)))
            self.weights[state] = (weight >> COST_AT << COST_AT) + (rank << BLOCK * FIELD_BITS)
        self.audits, self.turns = audits, 0

    def end(self) -> tuple[int, str, str]:
        """Cost, initials and SHA-256 of the cheapest repair."""
        self.add(b"", None)
        state = min(self.weights.keys() & {START, ASSISTANT}, key=self.weights.get)
        if self.turns:
            self._read_off()
        blocks, at = [], self.audits[self.weights[state] >> BLOCK * FIELD_BITS & (1 << RANK_BITS) - 1]
        while at:
            at, letters = at
            blocks.append(letters)
        return self.weights[state] >> COST_AT, "".join(reversed(blocks)), self.digests[state].hexdigest()


class _Conversation:
    """Faults and repair of the conversation that is passing through."""

    def __init__(self, conv_id: int | None, costs: Costs):
        self.conv_id, self.path = conv_id, _Path(costs)
        self.first = self.last = self.previous = None
        self.numbers = self.illegal = 0
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0}
        self.seen = set()

    def add(self, turn: int | None, role: bytes, text: bytes) -> None:
        if turn is not None and turn != self.last:
            self.first = turn if self.first is None else self.first
            self.last, self.numbers = turn, self.numbers + 1
        fault, words = None, text.rstrip(BLANKS)
        if not words:
            fault = "blank"
        else:
            content = hashlib.blake2b(b"%d:%s" % (len(role), role), digest_size=16)
            content.update(text)
            if content.digest() in self.seen:
                fault = "duplicate"
            elif words[-1:] not in (b".", b"!", b"?"):
                fault = "truncated"
            self.seen.add(content.digest())
        if fault:
            self.faults[fault] += 1
        initial = role[:1] or b" "
        self.illegal += self.previous is not None and self.previous + initial not in (b"su", b"ua", b"au")
        self.previous = initial
        self.path.add(initial, fault, role, text)

    def summary(self) -> tuple:
        gaps = 0 if self.first is None else self.last - self.first + 1 - self.numbers
        return (self.conv_id, gaps, *self.faults.values(), self.illegal, *self.path.end())


def _in_order(turns: DataFrame, *first: Column) -> DataFrame:
    """The turns of each conversation in one task, in order, in small batches."""
    return in_small_batches(turns.repartition("conv_id").sortWithinPartitions("conv_id", *first, "turn", "role", "text"))


def _turns(rows: DataFrame) -> DataFrame:
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit(" ")).cast("binary").alias(c) for c in ("role", "text"))
    return rows.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), role, text)


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in slices(batches):
        yield from zip(*(column.to_pylist() for column in batch.columns))


def repairs(rows: DataFrame, costs: Costs = Costs()) -> DataFrame:
    """One row per conversation of ``rows`` (``conv_id, turn, role, text``): its faults and its cheapest repair.

    ``gaps`` counts the numbers missing between its first and last turn, and
    ``illegal`` the neighbours whose roles may not follow each other.  Of each
    turn's faults the first of blank, duplicate and truncated counts.  ``audit``
    has the initial of each edit (Keep, Rerole, Delete, Insert), in order, and
    ``repaired_sha256`` is that of the repaired turns, a line ``role:text`` each.
    """

    def summaries(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done, current = [], None
        for conv_id, turn, role, text in _rows(batches):
            if current is None or current.conv_id != conv_id:
                if current is not None:
                    done.append(current.summary())
                current = _Conversation(conv_id, costs)
            current.add(turn, role, text)
            if len(done) >= 1000:
                yield _batch(done, SUMMARY)
                done = []
        yield _batch(done + ([current.summary()] if current is not None else []), SUMMARY)

    return _in_order(_turns(rows)).mapInArrow(summaries, SUMMARY)


def repaired_turns(rows: DataFrame, repaired: DataFrame) -> DataFrame:
    """The turns that are left, in order: ``conv_id``, ``place`` from 0, ``edit``, ``role`` and ``text``.

    ``repaired`` is what ``repairs`` returned for the same ``rows``.  Its initials
    are sorted before the turns of their conversation, which then pass by.
    """

    def apply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversation, edits, state, place, out, size = None, iter(""), START, 0, [], 0

        def left(role: bytes = b"", text: bytes = b"") -> Iterator[tuple]:
            """What the edits up to the next turn's own leave."""
            nonlocal state, place
            for edit in edits:
                if edit != "D":
                    stays = role if edit == "K" else ROLES[REPLY[state]]
                    state = INITIALS[state, stays[:1]]
                    yield conversation, place, edit, stays.decode(), b"" if edit == "I" else text
                    place += 1
                if edit != "I":
                    break

        for conv_id, turn, role, text, audit in _rows(batches):
            if audit is not None:
                out += left()
                conversation, edits, state, place = conv_id, iter(audit), START, 0
                continue
            out += left(role, text)
            size += len(text)
            if size > BATCH_BYTES or len(out) >= 10_000:
                yield _batch(out, TURNS)
                out, size = [], 0
        yield _batch(out + list(left()), TURNS)

    turns = _turns(rows)
    nothing = [F.lit(None).cast(turns.schema[c].dataType).alias(c) for c in ("turn", "role", "text")]
    both = turns.withColumn("audit", F.lit(None).cast("string")).unionByName(repaired.select("conv_id", *nothing, "audit"))
    return _in_order(both, F.col("audit").isNull()).mapInArrow(apply, TURNS)


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    fields = [(name, pa.int64() if kind == "long" else pa.string()) for name, kind in (f.split() for f in schema.split(", "))]
    return pa.RecordBatch.from_pylist([dict(zip((n for n, _ in fields), row)) for row in rows], schema=pa.schema(fields))
