"""Quality rules: text statistics and lines that many documents of a host share.

Menus, notices and other page furniture repeat over the documents of a host.  Each
line is normalised and hashed, and its distinct documents are counted per host;
lines above the limits are removed, and a document that is mostly such lines is
rejected.  Copies of one text count once, so a widely copied article is not taken
for furniture (removing copies is another step's work).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskfold.llm import tokens
from riskfold.llm.storage import written

SYMBOLS = b"#*$%&|<>"
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_IN_LINE = np.array([b != 10 for b in range(256)])
_SYMBOL = np.array([b in SYMBOLS for b in range(256)])


def _per_text(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0], np.cumsum(flags)])[offsets])


def _repeats(keys: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key: whether its text has it more than once, and whether it had it before."""
    order = np.lexsort((keys, owners))
    same = np.zeros(len(keys) + 1, bool)
    same[1:-1] = (keys[order][1:] == keys[order][:-1]) & (owners[order][1:] == owners[order][:-1])
    several, later = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    several[order], later[order] = same[:-1] | same[1:], same[:-1]
    return several, later


def measure(column: pa.Array) -> dict[str, pa.Array]:
    """Measures of each text, and the hash, words and number of each line that has a word."""
    data, offsets = tokens.text_bytes(column)
    found = tokens.words(column, tokens.NON_BLANK)
    inside = tokens.NON_BLANK[data] > 0

    grams, at, gram_offsets = tokens.ngrams(found.hashes, found.first, 3)
    several, _ = _repeats(grams, np.repeat(np.arange(len(column)), np.diff(gram_offsets)))
    repeated = np.zeros(len(found.hashes), bool)
    for k in range(3):
        repeated[at[several] + k] = True

    starts, ends = tokens.spans(_IN_LINE[data], offsets)
    words_in = np.searchsorted(found.starts, ends) - np.searchsorted(found.starts, starts)
    starts, ends, words_in = starts[words_in > 0], ends[words_in > 0], words_in[words_in > 0]
    owner = np.searchsorted(offsets, starts, "right") - 1
    _, later = _repeats(tokens.span_hashes(data.astype(np.uint16) + np.uint16(1), starts, ends), owner)

    # Normalised: blanks don't count, nor does the case of A-Z.
    rank = np.concatenate([[0], np.cumsum(inside)])
    letters = data[inside].astype(np.uint16)
    letters[(letters >= 65) & (letters <= 90)] += 32
    line = tokens.span_hashes(letters + np.uint16(1), rank[starts], rank[ends])
    breaks = np.concatenate([[0], np.cumsum(data == 10)])
    by_text = np.searchsorted(owner, np.arange(len(column) + 1))
    return {
        "n_words": pa.array(found.counts),
        "word_chars": pa.array(_per_text(inside & ((data & 0xC0) != 0x80), offsets)),
        "n_symbols": pa.array(_per_text(_SYMBOL[data], offsets)),
        "n_dup_lines": pa.array(np.bincount(owner[later], minlength=len(column))),
        "n_repeat_words": pa.array(_per_text(repeated, found.first)),
        "lines": tokens.list_column(line.view(np.int64), by_text),
        "line_words": tokens.list_column(words_in, by_text),
        "line_numbers": tokens.list_column(breaks[starts] - breaks[offsets[:-1][owner]], by_text),
    }


def _measured(docs: DataFrame) -> DataFrame:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in tokens.slices(batches, "text"):
            columns = {"id": part.column("id"), "host": part.column("host"), "text_key": part.column("text_key")} | measure(part.column("text"))
            yield pa.RecordBatch.from_arrays([pc.cast(x, pa.int64()) if k in MEASURES else x for k, x in columns.items()], names=list(columns))

    kind = docs.schema["id"].dataType.simpleString()
    measures = ", ".join(f"{x} long" for x in MEASURES)
    return docs.mapInArrow(run, f"id {kind}, host string, text_key long, {measures}, lines array<long>, line_words array<long>, line_numbers array<long>")


def judge(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", host_column: str = "source", min_words: int = 50, max_repeated: float = 0.5, max_share: float = 0.02, min_documents: int = 10, min_left: float = 0.5) -> DataFrame:
    """Each row's measures and verdict: the id, ``host``, ``text_key``, the measures, ``base_failed``, ``kept`` and ``removed_lines``.

    ``base_failed``: fewer than ``min_words`` words, or more than ``max_repeated``
    of them in three-word runs that the text repeats.  A line is removed if more
    than ``max_share`` of its host's distinct texts have it, and at least
    ``min_documents``; ``removed_lines`` holds the numbers of such lines, from 0.
    ``kept`` is false if the base rules fail or if less than ``min_left`` of the
    words would be left.  A null text counts as empty, and a null host as the
    empty name.  Repeated rows get the same verdict.
    """
    docs = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), F.coalesce(F.col(host_column).cast("string"), F.lit("")).alias("host"), F.xxhash64(text_column).alias("text_key"))
    facts = written(_measured(docs), "measured")

    texts = facts.where("n_words > 0").groupBy("host", "text_key").agg(*(F.first(x).alias(x) for x in ("lines", "line_words", "line_numbers")))
    texts = written(texts, "texts")
    lines = texts.select("host", "text_key", F.explode(F.arrays_zip("lines", "line_words", "line_numbers")).alias("x")).select("host", "text_key", F.col("x.lines").alias("line"), F.col("x.line_words").alias("words"), F.col("x.line_numbers").alias("number"))
    counts = texts.select("host", F.explode(F.array_distinct("lines")).alias("line")).groupBy("host", "line").agg(F.count("*").alias("n")).where(F.col("n") >= min_documents)
    totals = texts.groupBy("host").agg(F.count("*").alias("total"))
    frequent = written(counts.join(totals, "host").where(F.col("n") > max_share * F.col("total")).select("host", "line"), "frequent")
    removed = lines.join(frequent, ["host", "line"]).groupBy("host", "text_key").agg(F.sum("words").alias("removed_words"), F.sort_array(F.collect_list("number")).alias("removed_lines"))

    failed = (F.col("n_words") < min_words) | (F.col("n_repeat_words") > max_repeated * F.col("n_words"))
    left = F.col("n_words") - F.coalesce("removed_words", F.lit(0))
    return (
        facts.drop("lines", "line_words", "line_numbers")
        .join(removed, ["host", "text_key"], "left")
        .select(F.col("id").alias(id_column), "host", "text_key", *MEASURES, failed.alias("base_failed"), (~failed & (left >= min_left * F.col("n_words"))).alias("kept"), F.coalesce("removed_lines", F.array().cast("array<bigint>")).alias("removed_lines"))
    )


def clean(docs: DataFrame, text_column: str = "text", host_column: str = "source", **rules: float) -> DataFrame:
    """The rows of ``docs`` that :func:`judge` keeps, without their removed lines; other columns are unchanged."""
    verdicts = judge(docs, host_column, text_column, host_column, **rules).where(~F.col("kept") | (F.size("removed_lines") > 0))
    changes = written(verdicts.groupBy("host", "text_key").agg(F.first("kept").alias("kept"), F.first("removed_lines").alias("removed")), "changes")
    same = (F.coalesce(docs[host_column].cast("string"), F.lit("")) == changes.host) & (F.xxhash64(docs[text_column]) == changes.text_key)
    rest = F.filter(F.split(docs[text_column], "\n", -1), lambda _, i: ~F.array_contains(changes.removed, i.cast("long")))
    text = F.when(F.size(changes.removed) > 0, F.array_join(rest, "\n")).otherwise(docs[text_column]).alias(text_column)
    return docs.join(changes, same, "left").where(F.coalesce(changes.kept, F.lit(True))).select(*(text if x == text_column else docs[x] for x in docs.columns))
