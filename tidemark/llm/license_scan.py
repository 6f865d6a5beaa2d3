"""Licence detection: matching statistics against a suffix automaton of licence texts.

One generalised suffix automaton holds the words of every licence template and
of every licence name.  Reading a document through it gives, at each word, the
longest run ending there that occurs in some template.  Runs that can't be
extended are chained, in order, into the spans of each template they cover; a
template counts as present when the chain covers enough of it.  Names such as
"mit license" are found at every place they stand, because the automaton's
suffix links lead from the current run to each name that ends it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame

from tidemark.llm.texts import batch, map_batches, type_of, utf8, words

# Licence names whose every occurrence is counted, with the label each gives.
NAMES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

# Wording by which a licence is recognised when it is quoted or paraphrased.
TEMPLATES = {
    "apache": (
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file "
        "except in compliance with the License. You may obtain a copy of the License at",
    ),
    "bsd": (
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ),
    "cc-by": ("This work is licensed under a Creative Commons Attribution License",),
    "cc-by-nc": ("Licensed under CC BY-NC", "Creative Commons Attribution-NonCommercial"),
    "cc-by-sa": ("Licensed under CC BY-SA", "Creative Commons Attribution-ShareAlike"),
    "gpl": (
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU General Public License as published by the Free Software Foundation",
    ),
    "mit": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files (the Software), to deal in the Software "
        "without restriction",
    ),
    "mpl": ("This Source Code Form is subject to the terms of the Mozilla Public License",),
}


class SuffixAutomaton:
    """Generalised suffix automaton over word sequences, with the end places of each state."""

    def __init__(self, sequences: list[list[bytes]]):
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.size = [-1], [0]
        self.ends: list[set[tuple[int, int]]] = [set()]
        for number, sequence in enumerate(sequences):
            state = 0
            for place, word in enumerate(sequence):
                state = self._extend(state, word)
                self.ends[state].add((number, place + 1))
        for state in sorted(range(1, len(self.size)), key=self.size.__getitem__, reverse=True):
            self.ends[self.link[state]] |= self.ends[state]
        self.ends[0] = set()

    def _add(self, size: int, arcs: dict[bytes, int], link: int) -> int:
        self.next.append(arcs)
        self.size.append(size)
        self.link.append(link)
        self.ends.append(set())
        return len(self.size) - 1

    def _split(self, parent: int, word: bytes) -> int:
        """The state of the parent's longest run plus ``word``, parted from longer runs."""
        child = self.next[parent][word]
        if self.size[child] == self.size[parent] + 1:
            return child
        part = self._add(self.size[parent] + 1, dict(self.next[child]), self.link[child])
        self.link[child] = part
        while parent >= 0 and self.next[parent].get(word) == child:
            self.next[parent][word] = part
            parent = self.link[parent]
        return part

    def _extend(self, last: int, word: bytes) -> int:
        if word in self.next[last]:
            return self._split(last, word)
        state, parent = self._add(self.size[last] + 1, {}, 0), last
        while parent >= 0 and word not in self.next[parent]:
            self.next[parent][word] = state
            parent = self.link[parent]
        if parent >= 0:
            self.link[state] = self._split(parent, word)
        return state

    def walk(self, sequence: list[bytes]) -> int:
        """The state of a run that occurs in the automaton."""
        state = 0
        for word in sequence:
            state = self.next[state][word]
        return state


class LicenseScanner:
    """Finds licence names and template spans in the words of a document."""

    def __init__(self, names: dict[str, str], templates: dict[str, tuple[str, ...]], min_words: int, min_cover: float):
        self.names = [(words(n.encode()), label) for n, label in names.items()]
        self.templates = [(words(t.encode()), label) for label, texts in templates.items() for t in texts]
        self.automaton = SuffixAutomaton([w for w, _ in self.templates + self.names])
        self.min_words, self.min_cover = min_words, min_cover
        at = {self.automaton.walk(w): (len(w), label) for w, label in self.names}
        # Per state, the names that end a run of it, longest first.
        self.named: list[tuple[tuple[int, str], ...]] = []
        for state in range(len(self.automaton.size)):
            found, up = [], state
            while up > 0:
                if up in at:
                    found.append(at[up])
                up = self.automaton.link[up]
            self.named.append(tuple(found))
        self.vocabulary = set(self.automaton.next[0])

    def scan(self, text: list[bytes]) -> tuple[list[tuple[int, str]], list[tuple[int, int, int]]]:
        """Name places ``(start, label)`` and unextendable runs ``(end, length, state)``."""
        arcs, link, size, named = self.automaton.next, self.automaton.link, self.automaton.size, self.named
        places, runs = [], []
        state = length = 0
        before = -1
        known = self.vocabulary
        for i in [i for i, word in enumerate(text) if word in known]:
            if i != before + 1 and length:
                if length >= self.min_words:
                    runs.append((before + 1, length, state))
                state = length = 0
            word = text[i]
            if word not in arcs[state]:
                if length >= self.min_words:
                    runs.append((i, length, state))
                while word not in arcs[state]:
                    state = link[state]
                length = size[state]
            state = arcs[state][word]
            length += 1
            for n, label in named[state]:
                if n <= length:
                    places.append((i + 1 - n, label))
            before = i
        if length >= self.min_words:
            runs.append((before + 1, length, state))
        return places, runs

    def chain(self, runs: list[tuple[int, int, int]]) -> list[tuple[str, int, int, float]]:
        """Template spans ``(label, first word, end, share covered)`` from runs in text order.

        Runs of one template are chained while they move forward in it and stay
        within twice its length; each chain that covers ``min_cover`` of the
        template is a span.
        """
        hits: dict[int, list[tuple[int, int, int]]] = {}
        for end, length, state in runs:
            for number, place in self.automaton.ends[state]:
                if number < len(self.templates):
                    hits.setdefault(number, []).append((end, place, length))
        spans = []
        for number, found in hits.items():
            whole, label = len(self.templates[number][0]), self.templates[number][1]
            first, end, place, covered = 0, 0, 0, 0
            for stop, at, length in [*sorted(found), (1 << 60, 0, 0)]:
                fresh = min(length, at - place, stop - end)
                if covered and fresh > 0 and stop - first <= 2 * whole:
                    end, place, covered = stop, at, covered + fresh
                elif stop > end:
                    if covered >= self.min_cover * whole:
                        spans.append((label, first, end, covered / whole))
                    first, end, place, covered = stop - length, stop, at, length
        return sorted(spans, key=lambda s: (s[1], s[2], s[0]))


OUT = [
    ("id", None),
    ("n_words", pa.int64()),
    ("names", pa.list_(pa.struct([("label", pa.string()), ("first_word", pa.int64())]))),
    (
        "spans",
        pa.list_(
            pa.struct(
                [("label", pa.string()), ("first_word", pa.int64()), ("end_word", pa.int64()), ("covered", pa.float64())]
            )
        ),
    ),
]


def _scan_batches(scanner: LicenseScanner, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in batches:
        counts, names, spans = [], [], []
        for data in part.column(1):
            text = words(data.as_py())
            places, runs = scanner.scan(text)
            counts.append(len(text))
            names.append([{"label": label, "first_word": at} for at, label in places])
            spans.append(
                [dict(zip(("label", "first_word", "end_word", "covered"), s, strict=True)) for s in scanner.chain(runs)]
                if runs
                else []
            )
        yield batch(OUT, part.column(0), counts, names, spans)


def scan_licenses(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    names: dict[str, str] = NAMES,
    templates: dict[str, tuple[str, ...]] = TEMPLATES,
    min_words: int = 3,
    min_cover: float = 0.6,
) -> DataFrame:
    """Licence names and template spans of every document.

    Returns one row per input row: ``id, n_words``, ``names`` (label and first
    word of every place a licence name stands) and ``spans`` (label, first word,
    end and covered share of every template found).  Runs shorter than
    ``min_words`` are not chained.  A null or empty text has no words and empty
    lists; repeated rows and null ids are kept as they are; other columns are
    ignored.
    """
    scanner = LicenseScanner(names, templates, min_words, min_cover)
    rows = documents.select(documents[id_column].alias("id"), utf8(text_column).alias("data"))
    return map_batches(
        rows,
        partial(_scan_batches, scanner),
        f"id {type_of(documents, id_column)}, n_words long, names array<struct<label string, first_word long>>, "
        "spans array<struct<label string, first_word long, end_word long, covered double>>",
    )
