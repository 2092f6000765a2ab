"""Licences in documents, recognised by their sentences.

Every known licence sentence has an identifier. A document becomes the sequence of the
identifiers of its known sentences, and each licence is a rule: an ordered sequence of
identifiers. Differences in case, punctuation and line breaks do not matter: a sentence may
begin and end at any end of a sentence or line, so notices are also found below lines without
a full stop, around blank lines and in comments.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

APACHE_TERMS = "under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. You may obtain a copy of the License at"

#: (licence, wording) of the notices and texts to recognise; each is one rule.
LICENCE_WORDINGS = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "This project is licensed under the MIT License."),
    ("MIT", "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    *(("Apache-2.0", f"{start} {APACHE_TERMS} {scheme}://www.apache.org/licenses/LICENSE-2.0") for start in ("Licensed", "The ASF licenses this file to You") for scheme in ("http", "https")),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "Licensed under the GNU General Public License, version 3."),
    ("GPL-3.0-or-later", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("GPL-2.0-or-later", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"),
    *(("ISC", f"Permission to use, copy, modify, {both} distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.") for both in ("and/or", "and")),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("CC0-1.0", "This work is released under CC0 1.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("all-rights-reserved", "All rights reserved."),
]

SENTENCE_END = re.compile(r"(?<=[.!?:;])\s+")
WORD = re.compile(r"[^\W_]+")


def normalise(sentence: str) -> str:
    return " ".join(WORD.findall(sentence.lower()))


class SentenceRules:
    def __init__(self, wordings: list[tuple[str, str]]):
        self.ids: dict[str, int] = {}
        self.rules: dict[int, list[tuple[tuple[int, ...], str]]] = defaultdict(list)
        for licence, wording in wordings:
            sequence = tuple(self.ids.setdefault(normalise(s), len(self.ids)) for s in SENTENCE_END.split(wording) if normalise(s))
            if sequence:
                self.rules[sequence[0]].append((sequence, licence))
        self.sentences = sorted(self.ids)
        #: Only lines that begin like a known sentence are normalised.
        self.beginnings = re.compile(r"\W*(?:" + "|".join(sorted({re.escape(s.split()[0]) for s in self.ids})) + r")\b", re.IGNORECASE) if self.ids else None

    def _known(self, lines: list[str], start: int) -> dict[int, int]:
        """Known sentences that begin with line ``start``: the line after each, by identifier."""
        known, words = {}, ""
        for end in range(start, len(lines)):
            words = f"{words} {normalise(lines[end])}".strip()
            at = bisect_left(self.sentences, words)
            if at == len(self.sentences) or not self.sentences[at].startswith(words):
                break
            if self.sentences[at] == words:
                known[self.ids[words]] = end + 1
        return known

    def licences(self, text: str) -> list[tuple[str, int, int]]:
        """Licence, first sentence and number of sentences of every rule found, in order.
        Sentences used by a longer rule do not count for another one."""
        # Sentences are cut at line ends too; lines without words are left out.
        cut = [(place, line) for place, sentence in enumerate(SENTENCE_END.split(text)) for line in sentence.split("\n") if WORD.search(line)]
        places, lines = zip(*cut) if cut else ((), ())
        found, free = [], 0
        for k, line in enumerate(lines if self.ids else ()):
            if k < free or not self.beginnings.match(line):
                continue
            matches = []
            for first in (known := self._known(lines, k)):
                for rule, licence in self.rules.get(first, ()):
                    end = known[first]
                    for sentence in rule[1:]:
                        end = end and self._known(lines, end).get(sentence)
                    if end:
                        matches.append((len(rule), end, licence))
            if matches:
                size, free, licence = max(matches)
                found.append((licence, places[k], size))
        return found


def scan_licences(docs: DataFrame, wordings: list[tuple[str, str]] | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, licence, first_sentence, n_sentences)`` of each licence in each document.

    ``first_sentence`` counts sentences from 0. A rule's sentences must follow each other
    directly. A known sentence may also stand on lines of its own inside unpunctuated text.
    Null and empty texts hold no licence and give no row; several mentions give one row
    each, and so do repeated rows. Other columns are not read.
    """
    wordings = LICENCE_WORDINGS if wordings is None else wordings
    names = ["doc_id", "licence", "first_sentence", "n_sentences"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rules = SentenceRules(wordings)
        for batch in batches:
            rows = [(doc_id.as_py(), *hit) for doc_id, text in zip(*batch.columns) if text.is_valid for hit in rules.licences(text.as_py())]
            columns = zip(*rows) if rows else [[]] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.string(), pa.int32(), pa.int32()))], names=names)

    return docs.select(F.col(id_col).cast("long"), F.col(text_col)).mapInArrow(run, "doc_id long, licence string, first_sentence int, n_sentences int")
