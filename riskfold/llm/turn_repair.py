"""Conversations repaired to a proper order of turns at the least cost.

A proper conversation is empty, or an optional system turn and then user and assistant
turns by turns.  Every turn is kept, given another role or deleted, and empty turns may
be inserted anywhere.  A weighted grammar in Chomsky normal form describes what a span of
turns can become: nothing, a lone system turn, or an alternating chain, named by its first
and last roles.  The cell of a span holds the cheapest (cost, audit) for each of these
names, where the audit has one letter per edit.  Cells of single turns are closed under
insertion, and neighbouring spans are combined bottom-up by span length.

Wherever a chain is cut, both parts are named by the grammar, so one split of a span gives
the same minimum as trying all of them, and spans can double in length.  That also lets
several tasks share a long conversation: turns are sorted into ranges, each range gives
one cell for its part of a conversation, and these few cells are combined in the end.
The repaired turns are then streamed in order, never held together.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import chain, groupby, islice, product

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskfold.llm.storage import with_size_check, written

Cell = dict[str, tuple[int, str]]

ROLES = {"u": "user", "a": "assistant"}
# Role initials that may follow each other.
FOLLOW = {"su", "ua", "au"}
# What a span can become: nothing, a system turn, or a chain by its first and last roles.
NAMES = ("", "s", "uu", "ua", "au", "aa", "su", "sa")
PROPER = ("", "ua", "sa")
RELABEL, DELETE, INSERT, CUT_OFF = 3, 4, 3, 3

# Binary rules: a span of the first name followed by one of the second.
GRAMMAR = {(x, y): x[0] + y[-1] for x, y in product(NAMES, NAMES) if x and y and x[-1] + y[0] in FOLLOW}
GRAMMAR |= {(x, ""): x for x in NAMES} | {("", x): x for x in NAMES}
_INSERTED: Cell = {"uu": (INSERT, "I"), "aa": (INSERT, "I")}


def _cheapest(cells: Iterable[Cell]) -> Cell:
    out: Cell = {}
    for name, edits in chain.from_iterable(cell.items() for cell in cells):
        if name not in out or edits < out[name]:
            out[name] = edits
    return out


def combined(left: Cell, right: Cell) -> Cell:
    """The cell of two neighbouring spans.

    Audits of equal cost over the same turns are never prefixes of each other, as
    every further letter costs something, so the least of both parts joins to the
    least of the whole.
    """
    out: Cell = {}
    for (x, (cost, audit)), (y, (more, rest)) in product(left.items(), right.items()):
        name = GRAMMAR.get((x, y))
        if name is not None and (name not in out or cost + more <= out[name][0]):
            found = (cost + more, audit + rest)
            out[name] = min(out.get(name, found), found)
    return out


def _closed(cell: Cell) -> Cell:
    """``cell`` with turns inserted before and after, as long as that makes new or cheaper names."""
    before = None
    while cell != before:
        before, cell = cell, _cheapest([cell, combined(_INSERTED, cell), combined(cell, _INSERTED)])
    return cell


@lru_cache(maxsize=64)
def _editable(initial: str, cut_off: bool) -> Cell:
    """The cell of one turn that may stay."""
    late = CUT_OFF if cut_off else 0
    kept = {"s": "s", "u": "uu", "a": "aa"}.get(initial)
    changed = {"": (DELETE, "D"), "uu": (RELABEL + late, "R"), "aa": (RELABEL + late, "R")}
    return _closed(_cheapest([changed, {kept: (late, "K")} if kept else {}]))


@lru_cache(maxsize=4)
def _deleted(turns: int) -> Cell:
    """The cell of neighbouring turns that must all go."""
    return _closed({"": (DELETE * turns, "D" * turns)})


def parsed(singles: Iterable[Cell]) -> Cell:
    """The cell of a whole row of spans; equal lengths are combined first."""
    open_spans: list[tuple[int, Cell]] = []
    for cell in singles:
        length = 1
        while open_spans and open_spans[-1][0] == length:
            cell, length = combined(open_spans.pop()[1], cell), 2 * length
        open_spans.append((length, cell))
    cell: Cell = {"": (0, "")}
    for _, left in reversed(open_spans):
        cell = combined(left, cell)
    return cell


_TYPES = {"int": pa.int32(), "long": pa.int64(), "string": pa.string(), "array<long>": pa.list_(pa.int64()), "array<string>": pa.list_(pa.string())}
_PIECE = {"part": "int", "names": "array<string>", "costs": "array<long>", "audits": "array<string>"}
_PIECE |= dict.fromkeys(("blank", "duplicate", "truncated", "illegal", "turns", "first_turn", "last_turn"), "long") | {"first_role": "string", "last_role": "string"}
_AUDIT = dict.fromkeys(("gaps", "blank", "duplicate", "truncated", "illegal", "cost"), "long") | {"audit": "string", "repaired_sha256": "string"}
_TURN = {"turn": "long", "role": "string", "text": "string", "edit": "string"}


def _rows(batches: Iterable[pa.RecordBatch], step: int = 64) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, batch.num_rows, step):
            yield from batch.slice(start, step).to_pylist()


def _mapped(df: DataFrame, make: Callable[[Iterable[pa.RecordBatch]], Iterator[dict]], columns: dict[str, str]) -> DataFrame:
    """The rows (id and ``columns``) that ``make`` yields from the batches of ``df``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for first in batches:
            schema = pa.schema([first.schema.field("id"), *((x, _TYPES[kind]) for x, kind in columns.items())])
            rows = make(chain([first], batches))
            while some := list(islice(rows, 64)):
                yield pa.RecordBatch.from_pylist(some, schema=schema)

    kinds = {"id": df.schema["id"].dataType.simpleString()} | columns
    return df.mapInArrow(run, ", ".join(f"{x} {kind}" for x, kind in kinds.items()))


def _pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """One row for each conversation's part in this range of turns."""
    part = TaskContext.get().partitionId()
    for conversation, turns in groupby(_rows(batches), key=lambda x: x["id"]):
        n = dict.fromkeys(("blank", "duplicate", "truncated", "illegal", "turns"), 0) | dict.fromkeys(("first_turn", "last_turn", "first_role", "last_role"))

        def singles(turns=turns, n=n) -> Iterator[Cell]:
            for x in turns:
                copies, initial = x["copies"], x["initial"]
                if x["turn"] is not None and x["turn"] != n["last_turn"]:
                    n["turns"] += 1
                    n["first_turn"] = x["turn"] if n["first_turn"] is None else n["first_turn"]
                    n["last_turn"] = x["turn"]
                n["illegal"] += copies - 1 + (n["last_role"] is not None and n["last_role"] + initial not in FOLLOW)
                n["first_role"] = initial if n["first_role"] is None else n["first_role"]
                n["last_role"] = initial
                fresh = not (x["blank"] or x["seen"])
                n["blank" if x["blank"] else "duplicate"] += copies - fresh
                if fresh:
                    n["truncated"] += x["cut_off"]
                    yield _editable(initial, x["cut_off"])
                if copies > fresh:
                    yield _deleted(copies - fresh)

        cell = parsed(singles())
        yield {"id": conversation, "part": part, "names": list(cell), "costs": [x for x, _ in cell.values()], "audits": [x for _, x in cell.values()], **n}


def _summary(pieces: list[dict]) -> dict:
    """Counts, cost and audit of a conversation from its parts in order."""
    total = {x: sum(p[x] for p in pieces) for x in ("blank", "duplicate", "truncated", "illegal", "turns")}
    for before, after in zip(pieces, pieces[1:], strict=False):
        total["illegal"] += before["last_role"] + after["first_role"] not in FOLLOW
    numbered = [p for p in pieces if p["turns"]]
    for before, after in zip(numbered, numbered[1:], strict=False):
        total["turns"] -= before["last_turn"] == after["first_turn"]
    gaps = numbered[-1]["last_turn"] - numbered[0]["first_turn"] + 1 - total.pop("turns") if numbered else total.pop("turns")
    cell = parsed({name: (cost, audit) for name, cost, audit in zip(p["names"], p["costs"], p["audits"], strict=True)} for p in pieces)
    cost, audit = min(cell[x] for x in PROPER if x in cell)
    return {"gaps": gaps, **total, "cost": cost, "audit": audit}


def _edited(audit: str, turns: Iterable[dict]) -> Iterator[tuple[str, str, str]]:
    """(edit, role, text) of every turn that stays or is inserted."""
    source = chain.from_iterable([x] * x["copies"] for x in turns)
    last = ""
    for edit in audit:
        turn = None if edit == "I" else next(source)
        if edit == "D":
            continue
        role = turn["role"] if edit == "K" else ROLES["a" if last == "u" else "u"]
        last = role[:1]
        yield edit, role, turn["text"] if turn else ""


def _conversations(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[object, dict, Iterator[tuple[str, str, str]]]]:
    for conversation, rows in groupby(_rows(batches), key=lambda x: x["id"]):
        pieces, first = [], None
        for x in rows:
            if x["piece"] is None:
                first = x
                break
            pieces.append(x["piece"])
        summary = _summary(pieces)
        yield conversation, summary, _edited(summary["audit"], chain([first], rows))


def _planned(turns: DataFrame, id_column: str) -> DataFrame:
    """Each conversation's parsed parts followed by its turns, in order."""
    role, text = (F.coalesce(x, F.lit(" ")).alias(x) for x in ("role", "text"))
    same = turns.select(F.col(id_column).alias("id"), F.col("turn").cast("long").alias("turn"), role, text).groupBy("id", "turn", "role", "text").agg(F.count("*").alias("copies"))
    end = F.substring(F.rtrim("text", F.lit(" \t\n\v\f\r")), -1, 1)
    facts = {"text_key": F.md5("text"), "initial": F.substring("role", 1, 1), "blank": end == "", "cut_off": ~end.isin("", ".", "!", "?")}
    same = written(same.withColumns(facts), "turns")

    place = F.struct(F.col("turn").isNotNull().alias("numbered"), "turn")
    repeats = same.groupBy("id", "role", "text_key").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    repeats = with_size_check(written(repeats.withColumnsRenamed({"id": "id_", "role": "role_", "text_key": "text_key_"}), "repeats"))
    again = F.col("id").eqNullSafe(F.col("id_")) & (F.col("role") == F.col("role_")) & (F.col("text_key") == F.col("text_key_"))
    seen = F.coalesce(F.col("first") < place, F.lit(False)).alias("seen")
    order = ["id", "turn", "role", "text_key"]
    facts = same.join(repeats, again, "left").select(*order, "copies", "initial", "blank", "cut_off", seen)

    pieces = written(_mapped(facts.repartitionByRange(*order).sortWithinPartitions(*order), _pieces, _PIECE), "pieces")
    pieces = pieces.select("id", F.struct(*_PIECE).alias("piece"))
    both = pieces.unionByName(same.select(*order, "text", "copies"), allowMissingColumns=True)
    return both.repartition("id").sortWithinPartitions("id", F.col("piece.part").asc_nulls_last(), "turn", "role", "text_key")


def audit_turns(turns: DataFrame, id_column: str = "conv_id") -> DataFrame:
    """One row per conversation: its faults, and the cheapest repair.

    ``gaps`` counts missing turn numbers; ``blank``, ``duplicate`` and ``truncated``
    count turns by their first fault; ``illegal`` counts neighbours whose roles may not
    follow each other.  ``audit`` has a letter per edit (Keep, Relabel, Delete, Insert);
    of equally cheap repairs the first in alphabetical order counts.
    ``repaired_sha256`` is the digest of the repaired ``role:text`` lines.

    Turns go by number, nulls first, then by role.  A null role or text is one space.
    Repeated rows are duplicate turns; rows with a null id are one conversation.  Other
    columns are ignored; an empty table gives no rows.
    """
    def audits(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
        for conversation, summary, edited in _conversations(batches):
            digest, line_break = hashlib.sha256(), ""
            for _, role, text in edited:
                digest.update(f"{line_break}{role}:{text}".encode())
                line_break = "\n"
            yield {"id": conversation, **summary, "repaired_sha256": digest.hexdigest()}

    return _mapped(_planned(turns, id_column), audits, _AUDIT).withColumnRenamed("id", id_column)


def repair_turns(turns: DataFrame, id_column: str = "conv_id") -> DataFrame:
    """The repaired conversations: (id, turn, role, text, edit), turns numbered from 0.

    Rows are read as in :func:`audit_turns`.  A conversation of which nothing is left
    has no rows.
    """
    def repaired(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
        for conversation, _, edited in _conversations(batches):
            for turn, (edit, role, text) in enumerate(edited):
                yield {"id": conversation, "turn": turn, "role": role, "text": text, "edit": edit}

    return _mapped(_planned(turns, id_column), repaired, _TURN).withColumnRenamed("id", id_column)
