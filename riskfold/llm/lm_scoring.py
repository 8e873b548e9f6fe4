"""Pseudo-likelihood of documents under a small masked language model.

The model sees the ``RADIUS`` words on each side of a masked word and predicts it:
position-wise embeddings are summed and squashed, and a two-level softmax gives
first the word's group and then the word in it.  Rare words share entries of the
vocabulary; each has the part of its entry's probability that its count in the whole
corpus gives it.  Summed over every word of a text, the log-probabilities score the
text.

Training reads the whole corpus; by default an eighth of its words are predicted, the
others only serve as neighbours.  In each round every task trains a copy of the
model on its own texts, masking a different part of their words, and the copies are
averaged, weighted by the words they have seen.  What is gathered therefore grows
with the corpus, while the model that the tasks share has a fixed size.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskfold.llm import tokens
from riskfold.llm.storage import written

GROUPS = 32  # the vocabulary has GROUPS * GROUPS entries
WIDTH = 16
RADIUS = 2
BATCH = 1024
KNOWN = 1 << 19  # so many words' counts at most are held by every task; rarer words are joined with theirs


class Vocabulary:
    """Frequent words by rank; all others share ``spare`` (a power of two) entries by their hash, and 0 is the space beyond a text."""

    def __init__(self, hashes: list[int], spare: int = 64) -> None:
        order = np.argsort(np.array(hashes, np.uint64))
        self.hashes, self.ranks, self.spare = np.array(hashes, np.uint64)[order], order, spare

    @staticmethod
    def frequent(spare: int = 64) -> int:
        return GROUPS * GROUPS - 1 - spare

    def entries(self, hashes: np.ndarray) -> np.ndarray:
        other = 1 + (hashes % np.uint64(self.spare)).astype(np.int64)
        if not len(self.hashes):
            return other
        place = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[place] == hashes, 1 + self.spare + self.ranks[place], other)


class Shares:
    """Log-probability of a word within its entry, by word counts and the total count of each shared entry."""

    def __init__(self, hashes: np.ndarray, counts: np.ndarray, totals: np.ndarray) -> None:
        order = np.argsort(hashes)
        self.hashes, self.logs, self.totals = hashes[order], np.log(counts[order]), np.log(np.maximum(totals, 1))

    def of(self, hashes: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The log-probabilities, and the indexes of words without a known count, which here count as 1."""
        out = np.zeros(len(hashes))
        rare = np.flatnonzero(entries <= len(self.totals))
        out[rare] = -self.totals[entries[rare] - 1]
        if not len(self.hashes):
            return out, rare
        place = np.minimum(np.searchsorted(self.hashes, hashes[rare]), len(self.hashes) - 1)
        known = self.hashes[place] == hashes[rare]
        out[rare[known]] += self.logs[place[known]]
        return out, rare[~known]


class WindowNetwork:
    """Predicts a word from its neighbours; ``rows`` are all weights as one (n, WIDTH) matrix."""

    def __init__(self, rows: np.ndarray | None = None) -> None:
        size = GROUPS * GROUPS
        shapes = (2 * RADIUS * size, GROUPS, size, GROUPS // WIDTH, size // WIDTH)
        if rows is None:
            rows = np.random.default_rng(5).normal(0, 0.1, (sum(shapes), WIDTH))
            rows[sum(shapes[:3]) :] = 0
        self.rows = np.ascontiguousarray(rows, np.float32)
        cuts = np.cumsum((0, *shapes))
        near, group, word, group_bias, word_bias = (self.rows[a:b] for a, b in zip(cuts[:-1], cuts[1:], strict=True))
        self.near, self.group, self.word = near, group, word.reshape(GROUPS, GROUPS, WIDTH)
        self.group_bias, self.word_bias = group_bias.reshape(-1), word_bias.reshape(GROUPS, GROUPS)

    def _hidden(self, context: np.ndarray) -> np.ndarray:
        total = self.near[context[:, 0]]
        for k in range(1, context.shape[1]):
            total += self.near[context[:, k]]
        return np.tanh(total, out=total)

    def log_probabilities(self, context: np.ndarray, target: np.ndarray, rate: float = 0.0) -> np.ndarray:
        """Log-probability of each target; with a ``rate``, also takes a training step."""
        hidden = self._hidden(context)
        group, word = np.divmod(target, GROUPS)
        order = np.argsort(group.astype(np.uint8), kind="stable")
        cuts = np.searchsorted(group[order], np.arange(GROUPS + 1))
        out, back = _log_softmax(hidden @ self.group.T + self.group_bias, group)
        slope = back @ self.group if rate else None
        if rate:
            self.group -= rate * (back.T @ hidden)
            self.group_bias -= rate * back.sum(axis=0)
        for g in np.flatnonzero(np.diff(cuts)):
            rows = order[cuts[g] : cuts[g + 1]]
            part = hidden[rows]
            chance, back = _log_softmax(part @ self.word[g].T + self.word_bias[g], word[rows])
            out[rows] += chance
            if rate:
                slope[rows] += back @ self.word[g]
                self.word[g] -= rate * (back.T @ part)
                self.word_bias[g] -= rate * back.sum(axis=0)
        if rate:
            slope *= rate * (1 - hidden * hidden)
            for k in range(context.shape[1]):
                order = np.argsort(context[:, k], kind="stable")
                entry, first = np.unique(context[order, k], return_index=True)
                self.near[entry] -= np.add.reduceat(slope[order], first, axis=0)
        return out


def _log_softmax(logits: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log-probability of the chosen column, and the slope of its negative."""
    logits -= logits.max(axis=1, keepdims=True)
    rows = np.arange(len(logits))
    value = logits[rows, chosen]
    np.exp(logits, out=logits)
    total = logits.sum(axis=1)
    value -= np.log(total)
    logits /= total[:, None]
    logits[rows, chosen] -= 1
    return value, logits


def _windows(found: tokens.Words, vocabulary: Vocabulary, chosen: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Neighbours (as rows of the embedding) and entry of each chosen word; texts are set apart by empty space."""
    entry = vocabulary.entries(found.hashes)
    text = np.repeat(np.arange(len(found.counts)), found.counts)
    padded = np.zeros(len(entry) + RADIUS * (len(found.counts) + 1), np.int64)
    at = np.arange(len(entry)) + RADIUS * (text + 1)
    padded[at] = entry
    if chosen is not None:
        at, entry = at[chosen], entry[chosen]
    steps = [k for k in range(-RADIUS, RADIUS + 1) if k]
    return np.stack([padded[at + k] + i * GROUPS * GROUPS for i, k in enumerate(steps)], axis=1), entry


def _word_counts(texts: DataFrame) -> DataFrame:
    """(word, n) for every distinct word."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in tokens.slices(batches, "text"):
            words, n = np.unique(tokens.words(part.column("text")).hashes, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(n)], names=["word", "n"])

    return written(texts.mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")), "word-counts")


def _vocabulary(counts: DataFrame, known: int) -> tuple[Vocabulary, Shares]:
    top = counts.orderBy(F.desc("n"), "word").limit(Vocabulary.frequent()).collect()
    vocabulary = Vocabulary([r.word & (1 << 64) - 1 for r in top])
    totals = np.zeros(vocabulary.spare, np.int64)
    for r in counts.groupBy(F.col("word").bitwiseAND(vocabulary.spare - 1).alias("entry")).agg(F.sum("n").alias("n")).collect():
        totals[r.entry] = r.n
    for r in top:
        totals[r.word & vocabulary.spare - 1] -= r.n
    # Words with a count of at least the smallest power of two that so few reach.
    digits, held = 64, 0
    for r in counts.groupBy(F.length(F.bin("n")).alias("digits")).agg(F.count("*").alias("words")).orderBy(F.desc("digits")).collect():
        held += r.words
        if held > known:
            break
        digits = r.digits
    common = counts.where(F.length(F.bin("n")) >= digits).toArrow()
    return vocabulary, Shares(common.column("word").to_numpy().view(np.uint64), common.column("n").to_numpy(), totals)


def _trained(texts: DataFrame, vocabulary: Vocabulary, start: np.ndarray, turn: int, share: int, rate: float) -> np.ndarray:
    """The average of the models that the tasks train from ``start``; each masks one word in ``share``."""
    def train(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, seen = WindowNetwork(start.copy()), 0
        for part in tokens.slices(batches, "text"):
            found = tokens.words(part.column("text"))
            place = np.arange(len(found.hashes), dtype=np.uint64)
            masked = np.flatnonzero(tokens.mix(found.hashes + place) % np.uint64(share) == turn)
            masked = masked[np.argsort(tokens.mix(masked.astype(np.uint64)))]
            context, target = _windows(found, vocabulary, masked)
            for k in range(0, len(target), BATCH):
                model.log_probabilities(context[k : k + BATCH], target[k : k + BATCH], rate / BATCH)
            seen += len(target)
        if seen:
            columns = [pa.array(np.arange(len(model.rows))), pa.array(np.full(len(model.rows), seen))]
            yield pa.RecordBatch.from_arrays([*columns, *(pa.array(model.rows[:, k]) for k in range(WIDTH))], names=["row", "seen", *(f"w{k}" for k in range(WIDTH))])

    weights = ", ".join(f"w{k} float" for k in range(WIDTH))
    models = texts.mapInArrow(train, f"row long, seen long, {weights}")
    means = models.groupBy("row").agg(*((F.sum(F.col(f"w{k}") * F.col("seen")) / F.sum("seen")).alias(f"w{k}") for k in range(WIDTH)))
    rows = means.toPandas().sort_values("row")
    return rows.drop(columns="row").to_numpy(np.float32) if len(rows) else start


def score_documents(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", rounds: int = 2, share: int = 16, rate: float = 5.0, known: int = KNOWN) -> DataFrame:
    """One row per row of ``docs``: the id, ``n_words``, ``log_likelihood`` and ``mean_log_likelihood``.

    The model is trained on ``docs`` itself in ``rounds`` rounds, each of which masks
    one word in ``share``.  Null texts and texts without words have a likelihood of 0
    and no mean.  Repeated rows get equal scores; null ids stay null.  Tasks hold the
    counts of the ``known`` most frequent words at most, which doesn't change the result.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    counts, rows = _word_counts(texts.select("text")), WindowNetwork().rows
    vocabulary, shares = _vocabulary(counts, known)
    for turn in range(rounds):
        rows = _trained(texts.select("text"), vocabulary, rows, turn, share, rate)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = WindowNetwork(rows)
        for part in tokens.slices(batches, "text"):
            found = tokens.words(part.column("text"))
            context, target = _windows(found, vocabulary)
            chances = [model.log_probabilities(context[k : k + 8 * BATCH], target[k : k + 8 * BATCH]) for k in range(0, len(target), 8 * BATCH)]
            within, unknown = shares.of(found.hashes, target)
            total = np.concatenate([[0.0], np.cumsum(np.concatenate(chances) + within, dtype=np.float64)]) if chances else np.zeros(1)
            rest = tokens.list_column(found.hashes[unknown].view(np.int64), np.searchsorted(unknown, found.first))
            yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(found.counts), pa.array(np.diff(total[found.first])), rest], names=["id", "n_words", "sums", "rest"])

    kind = docs.schema[id_column].dataType.simpleString()
    scores = texts.mapInArrow(score, f"id {kind}, n_words long, sums double, rest array<long>")
    scores = written(scores.withColumn("row", F.monotonically_increasing_id()), "scores")
    rest = scores.select("row", F.explode("rest").alias("word")).join(counts, "word").groupBy("row").agg(F.sum(F.log("n")).alias("more"))
    total = F.col("sums") + F.coalesce("more", F.lit(0.0))
    return scores.join(rest, "row", "left").select(
        F.col("id").alias(id_column), "n_words", total.alias("log_likelihood"), F.when(F.col("n_words") > 0, total / F.col("n_words")).alias("mean_log_likelihood")
    )
