"""Secrets in texts: known patterns, and formats learned by grammar inference.

Three kinds are found by pattern: assigned secrets, access keys and long hex
strings.  Their values are labelled examples of what credentials look like.  A
probabilistic automaton is inferred from each kind's examples: the examples
form a prefix tree, and states of it are merged when the frequencies with
which their strings go on and end don't differ significantly.  Another
automaton is inferred from ordinary long strings.  Every long string outside
the patterns' matches is then scored; one that a credential format explains
better than ordinary text does, and about as well as that format's own
examples, is reported with the kind ``format``.

The automata are learned from at most ``EXAMPLES`` distinct strings of each
kind, chosen by hash; all texts are scanned and all candidates scored.

Null texts count as empty.  Texts without secrets have no spans; repeated rows
each get a row.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heatnet.llm.common import ROW_KEY, slices, text_rows, with_row_key
from heatnet.plans.store import materialize

KINDS = ("assign", "access", "hex", "format")
EXAMPLES = 400
ALPHA = 0.05
MISSED = 0.02
ORDINARY_ODDS = 1000

ASSIGN = re.compile(
    r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
LONG = re.compile(r"[A-Za-z0-9+/_.=-]{16,}")

Span = tuple[str, int, int]


def known_spans(text: str) -> tuple[list[Span], list[tuple[str, str]], list[tuple[int, int]]]:
    """Spans of the known kinds, the credentials in them, and the other long strings' places."""
    spans, values = [], []
    if ":" in text or "=" in text:
        for m in ASSIGN.finditer(text):
            if len(m[2]) >= 6:
                spans.append(("assign", *m.span()))
                values.append(("assign", m[2]))
    runs = [m.span() for m in LONG.finditer(text)]
    # both kinds consist of the characters of a long string and are longer than 16
    for kind, pattern in (("access", ACCESS), ("hex", HEX)):
        for start, end in runs:
            for m in pattern.finditer(text, start, end):
                spans.append((kind, *m.span()))
                values.append((kind, m[0]))
    taken = sorted(s[1:] for s in spans)
    free, at = [], 0
    for start, end in runs:
        while at < len(taken) and taken[at][1] <= start:
            at += 1
        if not any(a < end for a, _ in taken[at : at + 1]):
            free.append((start, end))
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]))), values, free


def _symbol(char: str) -> tuple[str, int]:
    """A character's class and the number of characters in it."""
    if char.isdigit():
        return "0", 10
    if "a" <= char <= "f":
        return "a", 6
    if char.islower():
        return "g", 20
    return ("A", 26) if char.isupper() else (char, 1)


class Automaton:
    """A deterministic probabilistic automaton over character classes, inferred from example strings.

    Of each state it keeps how many strings ended there, how many went on with
    which symbol, and to what state.
    """

    def __init__(self, examples: Iterable[str]):
        self.ends, self.went, self.next = [0], [{}], [{}]
        for text in examples:
            state = 0
            for symbol in (_symbol(c)[0] for c in text):
                self.went[state][symbol] = self.went[state].get(symbol, 0) + 1
                if symbol not in self.next[state]:
                    self.next[state][symbol] = len(self.next)
                    self.ends.append(0)
                    self.went.append({})
                    self.next.append({})
                state = self.next[state][symbol]
            self.ends[state] += 1
        self._merge_states()

    def _visits(self, state: int) -> int:
        return self.ends[state] + sum(self.went[state].values())

    def _compatible(self, a: int, b: int) -> bool:
        """Whether strings end and go on alike from both states and from those after them, by Hoeffding's bound."""
        todo = [(a, b)]
        while todo:
            a, b = todo.pop()
            n, m = self._visits(a), self._visits(b)
            bound = math.sqrt(0.5 * math.log(2 / ALPHA)) * (1 / math.sqrt(n) + 1 / math.sqrt(m))
            if abs(self.ends[a] / n - self.ends[b] / m) > bound:
                return False
            for symbol in self.went[a].keys() | self.went[b].keys():
                if abs(self.went[a].get(symbol, 0) / n - self.went[b].get(symbol, 0) / m) > bound:
                    return False
                if symbol in self.next[a] and symbol in self.next[b]:
                    todo.append((self.next[a][symbol], self.next[b][symbol]))
        return True

    def _merge(self, into: int, tree: int) -> None:
        """Add the counts of the tree from ``tree`` on to the states that its strings reach from ``into``."""
        todo = [(into, tree)]
        while todo:
            a, b = todo.pop()
            self.ends[a] += self.ends[b]
            for symbol, n in self.went[b].items():
                self.went[a][symbol] = self.went[a].get(symbol, 0) + n
                if symbol in self.next[a]:
                    todo.append((self.next[a][symbol], self.next[b][symbol]))
                else:
                    self.next[a][symbol] = self.next[b][symbol]

    def _merge_states(self) -> None:
        """Merge each state next to the settled ones into a compatible one, the most visited first, or settle it too."""
        settled = [0]
        while fringe := [(self.went[x][c], c, x) for x in settled for c, y in self.next[x].items() if y not in settled]:
            _, symbol, parent = max(fringe)
            state = self.next[parent][symbol]
            match = next((x for x in settled if self._compatible(x, state)), None)
            if match is None:
                settled.append(state)
            else:
                self.next[parent][symbol] = match
                self._merge(match, state)
        place = {state: n for n, state in enumerate(settled)}
        self.ends = [self.ends[x] for x in settled]
        self.went = [self.went[x] for x in settled]
        self.next = [{c: place[y] for c, y in self.next[x].items()} for x in settled]

    def likelihood(self, text: str) -> float:
        """Natural log probability of the string; what was never seen has half the weight of one example, spread over all symbols."""
        state, total = 0, 0.0
        for symbol, size in (*map(_symbol, text), (None, 1)):
            visits = self._visits(state) if state is not None else 0
            seen = 0 if state is None else self.ends[state] if symbol is None else self.went[state].get(symbol, 0)
            total += math.log((seen + 0.05) / (visits + 0.5) / size)
            state = self.next[state].get(symbol) if state is not None else None
        return total


class Formats:
    """The automaton of each kind of credential with the least likelihood of its own, and that of ordinary strings."""

    def __init__(self, credentials: dict[str, list[str]], ordinary: list[str]):
        self.ordinary = Automaton(ordinary)
        self.known = []
        for values in credentials.values():
            automaton, others = Automaton(values[::2]), values[1::2]
            if others:
                own = sorted(automaton.likelihood(v) / len(v) for v in others)
                self.known.append((automaton, own[int(MISSED * len(own))]))

    def match(self, text: str) -> bool:
        usual = self.ordinary.likelihood(text) + math.log(ORDINARY_ODDS)
        scores = ((automaton.likelihood(text), least) for automaton, least in self.known)
        return any(score > usual and score / len(text) >= least for score, least in scores)


SCANNED = (
    f"{ROW_KEY} long, doc_id long, spans array<struct<kind:string,start:int,end:int>>, "
    "credentials array<struct<kind:string,value:string>>, others array<struct<start:int,end:int,value:string>>"
)


def scan(docs: DataFrame) -> DataFrame:
    """Per row the spans of known kinds, the credentials in them, and all other long strings."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span, value = [("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())], ("value", pa.string())
        kinds = [pa.list_(pa.struct(f)) for f in (span, [span[0], value], [*span[1:], value])]
        for batch in slices(batches):
            columns: tuple[list, list, list] = ([], [], [])
            for text in batch.column("text"):
                text = text.as_py() or ""
                spans, credentials, others = known_spans(text)
                columns[0].append([dict(zip(("kind", "start", "end"), s)) for s in spans])
                columns[1].append([{"kind": k, "value": v} for k, v in credentials])
                columns[2].append([{"start": a, "end": b, "value": text[a:b]} for a, b in others])
            yield pa.RecordBatch.from_arrays(
                [batch.column(ROW_KEY), batch.column("doc_id"), *(pa.array(c, k) for c, k in zip(columns, kinds))],
                names=[ROW_KEY, "doc_id", "spans", "credentials", "others"],
            )

    return text_rows(with_row_key(docs)).mapInArrow(run, SCANNED)


def learn_formats(scanned: DataFrame) -> Formats:
    """Infer the automata from up to ``EXAMPLES`` distinct strings of each kind."""

    def examples(values: DataFrame) -> list[str]:
        return [r.value for r in values.distinct().orderBy(F.xxhash64("value"), "value").limit(EXAMPLES).collect()]

    labelled = scanned.select(F.explode("credentials").alias("c")).select("c.*")
    credentials = {kind: examples(labelled.where(F.col("kind") == kind).select("value")) for kind in KINDS[:3]}
    return Formats(credentials, examples(scanned.select(F.explode("others.value").alias("value"))))


def find_secrets(docs: DataFrame) -> DataFrame:
    """Per row the number of spans of each known kind, the digest of those spans, and all spans.

    A span reads ``kind:start:end`` in code points, the end exclusive; spans
    are joined by commas in order of their start, then of ``KINDS``.
    """
    scanned = materialize(scan(docs), "secret-scan")
    formats = learn_formats(scanned)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            base, every, counts = [], [], {kind: [] for kind in KINDS}
            for spans, others in zip(batch.column("spans").to_pylist(), batch.column("others").to_pylist()):
                known = [(s["start"], KINDS.index(s["kind"]), s["end"]) for s in spans]
                learned = [(o["start"], 3, o["end"]) for o in others if formats.match(o["value"])]
                texts = [",".join(f"{KINDS[k]}:{a}:{b}" for a, k, b in sorted(found)) for found in (known, known + learned)]
                base.append(hashlib.sha256(texts[0].encode()).hexdigest())
                every.append(texts[1])
                for number, kind in enumerate(KINDS):
                    counts[kind].append(sum(k == number for _, k, _ in known + learned))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(ROW_KEY),
                    batch.column("doc_id"),
                    *(pa.array(counts[k], pa.int64()) for k in KINDS[:3]),
                    pa.array(base, pa.string()),
                    pa.array(every, pa.string()),
                    pa.array(counts["format"], pa.int64()),
                ],
                names=[ROW_KEY, "doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans", "n_format"],
            )

    result = f"{ROW_KEY} long, doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string, n_format long"
    return scanned.select(ROW_KEY, "doc_id", "spans", "others").mapInArrow(run, result)
