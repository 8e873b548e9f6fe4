"""Licence notices inside texts, found through a positional index of rare words.

The words of known notices are weighted by their inverse document frequency in the
scanned corpus.  The index keeps, for the rarest words of each notice, the notice
and the word's position in it.  Where a text has such words, each posting proposes
where the notice would begin; places that several words agree on are compared word
by word, and count if enough of the notice's weight is there and its mandatory
phrase stands in it.  Texts are read twice, for the frequencies and for the scan,
and never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskfold.llm import tokens


@dataclass(frozen=True)
class Notice:
    label: str
    text: str
    phrase: str


# The usual notices and opening sentences of public licences.
NOTICES = (
    Notice("apache-2.0", "Licensed under the Apache License, Version 2.0", "apache license"),
    Notice("apache-2.0", "you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0", "apache org licenses"),
    Notice("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met", "source and binary forms"),
    Notice("cc-by", "Licensed under CC BY 4.0", "cc by 4"),
    Notice("cc-by-nc", "Licensed under CC BY-NC 4.0", "cc by nc"),
    Notice("cc-by-sa", "Licensed under CC BY-SA 4.0", "cc by sa"),
    Notice("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License", "creative commons attribution 4"),
    Notice("gpl", "This work is licensed under the GNU General Public License, version 3", "gnu general public license"),
    Notice("gpl", "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation", "gnu general public license"),
    Notice("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted", "with or without fee"),
    Notice("lgpl", "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation", "lesser general public license"),
    Notice("mit", "Released under the MIT License", "mit license"),
    Notice("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files", "hereby granted free of charge"),
    Notice("mpl-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0", "mozilla public license"),
    Notice("reserved", "All rights reserved", "all rights reserved"),
    Notice("unlicense", "This is free and unencumbered software released into the public domain", "free and unencumbered software"),
)

# Phrases that count wherever their words stand together.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}


def _document_frequencies(texts: DataFrame, vocabulary: np.ndarray) -> tuple[dict[int, int], int]:
    """How many texts have each word of ``vocabulary`` (the words of the notices), and how many texts there are."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in tokens.slices(batches, "text"):
            found = tokens.words(part.column("text"))
            place = np.minimum(np.searchsorted(vocabulary, found.hashes), len(vocabulary) - 1)
            known = np.flatnonzero(vocabulary[place] == found.hashes)
            owner = np.searchsorted(found.first, known, "right") - 1
            words = np.unique(owner * len(vocabulary) + place[known]) % len(vocabulary)
            totals = np.append(np.bincount(words, minlength=len(vocabulary)), part.num_rows)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(totals))), pa.array(totals)], names=["word", "n"])

    rows = texts.mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).collect()
    found = {r.word: r.n for r in rows}
    return {int(w): found.get(k, 0) for k, w in enumerate(vocabulary)}, found.get(len(vocabulary), 0)


class NoticeIndex:
    """Postings (notice, position) of the ``probes`` rarest words of each notice."""

    def __init__(self, notices: tuple[Notice, ...], frequency: dict[int, int], total: int, probes: int = 4) -> None:
        self.notices = notices
        self.words = [tokens.word_hashes(x.text) for x in notices]
        self.phrases = [tokens.word_hashes(x.phrase) for x in notices]
        self.weights = [np.array([math.log(1 + (total + 1) / (1 + frequency.get(int(w), 0))) for w in words]) for words in self.words]
        self.postings: dict[int, list[tuple[int, int]]] = {}
        for k, words in enumerate(self.words):
            rarest = sorted({int(w): -v for w, v in zip(words, self.weights[k], strict=True)}.items(), key=lambda x: (x[1], x[0]))[:probes]
            for w in dict(rarest):
                self.postings.setdefault(w, []).extend((k, int(p)) for p in np.flatnonzero(words == np.uint64(w)))
        self.probes = np.array(sorted(self.postings), np.uint64)

    def matches(self, found: tokens.Words, least: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(first word in the slice, notice, share of its weight) of every notice found."""
        hashes, proposals = found.hashes, []
        at = np.flatnonzero(np.isin(hashes, self.probes))
        for word, postings in self.postings.items():
            here = at[hashes[at] == np.uint64(word)]
            proposals += [np.stack([np.full(len(here), notice), here - place], axis=1) for notice, place in postings]
        places, agree = np.unique(np.concatenate(proposals), axis=0, return_counts=True)
        out = []
        for k, words in enumerate(self.words):
            start = places[(places[:, 0] == k) & (agree >= min(2, len(words))), 1]
            phrase = phrase_at = tokens.phrase_places(found, self.phrases[k]) if len(start) else start
            if not len(phrase):
                continue
            # Compare word by word, within the text that holds the notice's middle.
            text = np.searchsorted(found.first, np.clip(start + len(words) // 2, 0, len(hashes) - 1), "right") - 1
            index = start[:, None] + np.arange(len(words))
            inside = (index >= found.first[text][:, None]) & (index < found.first[text + 1][:, None])
            equal = inside & (hashes[np.clip(index, 0, len(hashes) - 1)] == words)
            share = np.minimum(equal @ self.weights[k] / self.weights[k].sum(), 1.0)  # sums may round up
            near = np.minimum(np.searchsorted(phrase_at, start - len(words)), len(phrase_at) - 1)
            holds = (phrase_at[near] >= start - len(words)) & (phrase_at[near] <= start + 2 * len(words))
            good = (share >= least) & holds
            first = np.maximum(start[good], found.first[text[good]])
            out.append((first, np.full(good.sum(), k), share[good]))
        return tuple(np.concatenate(x) for x in zip(*out, strict=True)) if out else (np.zeros(0, int), np.zeros(0, int), np.zeros(0))


def scan_licenses(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", notices: tuple[Notice, ...] = NOTICES, phrases: dict[str, str] = PHRASES, least: float = 0.7) -> DataFrame:
    """One row per row of ``docs``: the id, ``n_words``, the places of ``phrases`` and the notices found.

    ``phrase_words`` and ``phrase_labels`` hold the first word (from 0) and label of
    every place of a phrase; ``notice_words``, ``notice_labels`` and
    ``notice_scores`` those of every notice of which at least ``least`` of the
    weight is there, with that share.  Null and empty texts have empty arrays.
    Repeated rows and null ids stay as they are.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    vocabulary = np.unique(np.concatenate([tokens.word_hashes(x.text) for x in notices]))
    index = NoticeIndex(notices, *_document_frequencies(texts.select("text"), vocabulary))
    wanted = [(tokens.word_hashes(k), v) for k, v in phrases.items()]

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in tokens.slices(batches, "text"):
            found = tokens.words(part.column("text"))
            base = [tokens.phrase_places(found, words) for words, _ in wanted]
            which, at = np.repeat(np.arange(len(base)), [len(x) for x in base]), np.concatenate(base)
            first, notice, share = index.matches(found, least)
            columns = [part.column("id"), pa.array(found.counts)]
            for place, values in ((at, [(which, [x[1] for x in wanted])]), (first, [(notice, [x.label for x in notices]), (share, None)])):
                order = np.argsort(place, kind="stable")
                cuts = pa.array(np.searchsorted(place[order], found.first).astype(np.int32))
                owner = np.searchsorted(found.first, place[order], "right") - 1
                columns.append(pa.ListArray.from_arrays(cuts, pa.array(place[order] - found.first[owner], pa.int64())))
                for value, names in values:
                    columns.append(pa.ListArray.from_arrays(cuts, pa.array(value[order]) if names is None else pa.array(names, pa.string()).take(pa.array(value[order]))))
            yield pa.RecordBatch.from_arrays(columns, names=["id", "n_words", "phrase_words", "phrase_labels", "notice_words", "notice_labels", "notice_scores"])

    kind = docs.schema[id_column].dataType.simpleString()
    rows = texts.mapInArrow(scan, f"id {kind}, n_words long, phrase_words array<long>, phrase_labels array<string>, notice_words array<long>, notice_labels array<string>, notice_scores array<double>")
    return rows.withColumnRenamed("id", id_column)
