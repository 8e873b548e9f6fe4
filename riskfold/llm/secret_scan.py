"""Secrets in texts: by fixed patterns, and by formats inferred from known credentials.

A format is a probabilistic automaton.  It starts as the prefix tree of a sample of
labelled credentials, with counts on its states.  States are then merged as long as the
letters that follow them (and everything after those) are statistically compatible, so
that a fixed prefix stays a chain and a random part becomes a loop.  A last automaton is
inferred in the same way from ordinary long words.

Every long run of credential letters in the corpus is scored by how much likelier its
format is under a credential's automaton than under the ordinary one.  The automata are
small and travel with the tasks; texts are read in place and never shuffled.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Patterns of secrets by kind, with the group that holds the secret and its least length.
PATTERNS = {
    "assign": (r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]+", 0, 16),
}
# These consist of credential letters alone, so it is enough to search the long runs of them.
INSIDE_RUNS = {"access", "hex"}
ORDINARY = "ordinary"
# Runs of letters that a credential can have.
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_.=-])[A-Za-z0-9+/_.=-]{12,}")
_END = ""


@dataclass
class _State:
    """How often a value goes on from here with each letter, or ends (the empty letter)."""

    counts: dict[str, int] = field(default_factory=dict)
    next: dict[str, int] = field(default_factory=dict)

    @property
    def total(self) -> int:
        return sum(self.counts.values())


class Format:
    """A probabilistic automaton inferred from example values."""

    def __init__(self, values: Sequence[str], alpha: float = 0.01) -> None:
        self.states = [_State()]
        for value in values:
            at = self.states[0]
            for letter in value:
                at.counts[letter] = at.counts.get(letter, 0) + 1
                if letter not in at.next:
                    at.next[letter] = len(self.states)
                    self.states.append(_State())
                at = self.states[at.next[letter]]
            at.counts[_END] = at.counts.get(_END, 0) + 1
        self._bound = math.sqrt(0.5 * math.log(2 / alpha))
        self._merge_states()
        # What the format's own examples reach at least.
        self.least = min((self.log_probability(x) for x in values), default=0.0)

    def _merge_states(self) -> None:
        """Visits states outwards from the start; each is merged into a settled one or settles itself."""
        settled, known = [0], {0}
        before = None
        while before != known:
            before = set(known)
            for at in settled:  # grows while it is read
                state = self.states[at]
                for letter in sorted(state.next):
                    new = state.next[letter]
                    if new in known:
                        continue
                    same = next((old for old in settled if self._compatible(old, new)), None)
                    if same is None:
                        settled.append(new)
                        known.add(new)
                    else:
                        state.next[letter] = same
                        self._fold(same, new)
            if any(x not in known for at in settled for x in self.states[at].next.values()):
                before = None  # folding has given an earlier state new letters
        place = {old: k for k, old in enumerate(settled)}
        self.states = [_State(self.states[old].counts, {x: place[y] for x, y in self.states[old].next.items()}) for old in settled]

    def _compatible(self, old: int, new: int) -> bool:
        """Whether the shares of following letters agree within a Hoeffding bound, from here to the ends."""
        open_pairs = [(old, new)]
        while open_pairs:
            a, b = (self.states[x] for x in open_pairs.pop())
            n, m = a.total, b.total
            if not n or not m:
                continue
            margin = self._bound * (1 / math.sqrt(n) + 1 / math.sqrt(m))
            if any(abs(a.counts.get(x, 0) / n - b.counts.get(x, 0) / m) > margin for x in a.counts.keys() | b.counts.keys()):
                return False
            # Beyond this no difference can exceed the bound, however the letters go on.
            open_pairs += [(a.next[x], b.next[x]) for x in a.next.keys() & b.next.keys() if b.counts[x] > self._bound**2]
        return True

    def _fold(self, old: int, new: int) -> None:
        """Adds the tree below ``new`` to the automaton at ``old``."""
        open_pairs = [(old, new)]
        while open_pairs:
            at, other = open_pairs.pop()
            a, b = self.states[at], self.states[other]
            for letter, n in b.counts.items():
                a.counts[letter] = a.counts.get(letter, 0) + n
            for letter, below in b.next.items():
                if letter in a.next:
                    open_pairs.append((a.next[letter], below))
                else:
                    a.next[letter] = below

    def log_probability(self, value: str) -> float:
        """Mean log-probability of a letter of ``value`` (its end included); unseen steps get a small share."""
        at, total = 0, 0.0
        for letter in (*value, _END):
            state = self.states[at]
            total += math.log((state.counts.get(letter, 0) + 0.01) / (state.total + 1))
            at = state.next.get(letter, at)
        return total / (len(value) + 1)


@lru_cache(maxsize=1)
def _compiled() -> dict[str, re.Pattern]:
    # Letters of the assigned names count in either case, within ASCII.
    return {kind: re.compile(x, re.ASCII | (re.IGNORECASE if kind == "assign" else 0)) for kind, (x, _, _) in PATTERNS.items()}


def _spans(text: str) -> tuple[list[tuple[str, int, int, str]], list[re.Match]]:
    """(kind, start, end, secret) of the patterns' matches, and the long runs that none of them touches."""
    runs, base = list(CANDIDATE.finditer(text)), []
    for kind, pattern in _compiled().items():
        _, group, least = PATTERNS[kind]
        places = [x.span() for x in runs] if kind in INSIDE_RUNS else [(0, len(text))] if runs else []
        for match in (m for place in places for m in pattern.finditer(text, *place)):
            if match.end(group) - match.start(group) >= least:
                base.append((kind, match.start(), match.end(), match[group]))
    taken = sorted((start, end) for _, start, end, _ in base)
    return base, [x for x in runs if not _touched(taken, x)]


def _touched(taken: list[tuple[int, int]], run: re.Match) -> bool:
    # A match ends at most at the end of its last run, so the latest one that starts before the run's end decides.
    at = bisect_left(taken, (run.end(),))
    return at > 0 and max(end for _, end in taken[max(0, at - len(PATTERNS)) : at]) > run.start()


def _texts(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[object, str]]:
    for batch in batches:
        for key, text in zip(batch.column(0), batch.column(1), strict=True):
            yield key, text.as_py() or ""


def labelled_credentials(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """(label, value): secrets in the corpus labelled by the pattern that finds them, and ordinary long words."""
    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = set()
            for _, text in _texts([batch]):
                base, others = _spans(text)
                rows.update((kind, value) for kind, _, _, value in base)
                rows.update((ORDINARY, x[0]) for x in others)
            yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in rows], pa.string()) for k in (0, 1)], names=["label", "value"])

    return docs.select(F.lit(0).alias("id"), F.col(text_column).alias("text")).mapInArrow(find, "label string, value string").distinct()


def infer_formats(labelled: DataFrame, examples: int = 1000, longest: int = 200) -> dict[str, Format]:
    """An automaton for each label of ``labelled`` (label, value).

    Each is inferred from at most ``examples`` distinct values of at most ``longest``
    characters, drawn by hash, so that the same values always give the same automata.
    """
    rows = labelled.where(F.col("value").isNotNull() & (F.length("value") <= longest)).withColumn("part", F.pmod(F.xxhash64("value"), F.lit(32)))
    # A frequent label is cut down in parts first, so that no task gets more than 32 times the examples.
    for group in (["label", "part"], ["label"]):
        drawn = F.row_number().over(Window.partitionBy(*group).orderBy(F.xxhash64("value"), "value"))
        rows = rows.withColumn("n", drawn).where(F.col("n") <= examples).drop("n")
    rows = rows.select("label", "value").collect()
    values: dict[str, list[str]] = {}
    for row in sorted(rows):
        values.setdefault(row.label, []).append(row.value)
    return {label: Format(found) for label, found in values.items()}


def likeliest(value: str, formats: dict[str, Format]) -> tuple[float, str]:
    """The credential format under which ``value`` is likeliest, after its lead over ordinary words a letter."""
    ordinary = formats[ORDINARY].log_probability(value) if ORDINARY in formats else math.log(1 / 64)
    return max(((x.log_probability(value) - ordinary, label) for label, x in formats.items() if label != ORDINARY), default=(-math.inf, ""))


def scan_secrets(docs: DataFrame, formats: dict[str, Format], id_column: str = "doc_id", text_column: str = "text", least: float = 1.0) -> DataFrame:
    """(id, spans) for every row: where its whole text has secrets.

    A span has its ``kind``, ``start`` and ``end`` (code points, end exclusive) and
    ``score``, the log-likelihood a letter by which a credential format beats ordinary
    words.  All matches of the fixed patterns are spans; other runs of credential
    letters are spans of kind ``like-<label>`` if their score is at least ``least`` and
    they fit the format no worse than its examples.
    Spans go by start, then by kind.  Null and empty texts have none; repeated rows and
    null ids stay as they are.
    """
    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        order = list(PATTERNS)
        kind = pa.list_(pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64(), "score": pa.float64()}))
        for batch in batches:
            found = []
            for _, text in _texts([batch]):
                base, others = _spans(text)
                spans = [(start, order.index(x), x, end, likeliest(value, formats)[0]) for x, start, end, value in base]
                for run in others:
                    score, label = likeliest(run[0], formats)
                    if score >= least and formats[label].log_probability(run[0]) >= formats[label].least:
                        spans.append((run.start(), len(order), f"like-{label}", run.end(), score))
                found.append([{"kind": x, "start": start, "end": end, "score": score} for start, _, x, end, score in sorted(spans)])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, kind)], names=["id", "spans"])

    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    key = docs.schema[id_column].dataType.simpleString()
    return texts.mapInArrow(scan, f"id {key}, spans array<struct<kind: string, start: long, end: long, score: double>>").withColumnRenamed("id", id_column)
