"""Licence scans: which licence notices stand in a text, by a positional index of their rarest words.

Every template is filed under its words of highest IDF, with their places in it.  A text looks its own words up there;
places that agree on where the template would start are counted, and a match counts once enough of the template's
rare words agree and its mandatory phrases follow.  Fixed phrases are labelled directly.
"""

from __future__ import annotations

import math
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventledger.llm.tables import read
from eventledger.llm.text_arrays import Words, byte_set, map_texts, slices, span_hashes

WORD_BYTES = byte_set(bytes(range(48, 58)) + bytes(range(97, 123)) + bytes(range(128, 256)))

#: Phrases that decide a label on their own.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}

#: Standard short notices of common licences: label, text, phrases that must follow in it.
TEMPLATES = [
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files", ["free of charge"]),
    ("apache-2", "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License", ["apache license version 2"]),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License", ["gnu general public license"]),
    ("gpl", "This work is licensed under the GNU General Public License, version 3", ["gnu general public license"]),
    ("lgpl", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License", ["gnu lesser general public license"]),
    ("agpl", "it under the terms of the GNU Affero General Public License as published by the Free Software Foundation", ["gnu affero general public license"]),
    ("mpl-2", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0", ["mozilla public license v 2"]),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met", ["source and binary forms"]),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted", ["with or without fee"]),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License", ["creative commons attribution 4 0"]),
    ("cc-by-sa", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License", ["creative commons attribution sharealike"]),
    ("unlicense", "This is free and unencumbered software released into the public domain", ["public domain"]),
]
#: Rarest words under which a template is filed, and the share of them that must agree on its place.
KEYS_PER_TEMPLATE = 6
LEAST_AGREEMENT = 0.6
#: Words that may be missing or added between two keys.
SLACK = 2


def _words(text: str) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))


def _hashes(words: list[str]) -> np.ndarray:
    raw = [w.encode() for w in words]
    ends = np.cumsum([len(w) for w in raw], dtype=np.int64)
    return span_hashes(np.frombuffer(b"".join(raw), np.uint8), ends - [len(w) for w in raw], ends) if raw else np.zeros(0, np.uint64)


class Index:
    """Templates and phrases as word hashes, with the postings of each template's rarest words."""

    def __init__(self, templates: list[tuple[str, str, list[str]]], phrases: dict[str, str], idf: dict[str, float] | None = None):
        idf = idf or {}
        self.labels = [label for label, _, _ in templates]
        self.lengths = np.array([len(_words(text)) for _, text, _ in templates], np.int64)
        self.phrases = [_hashes(_words(p)) for p in phrases]
        self.phrase_labels = list(phrases.values())
        self.mandatory = [[_hashes(_words(p)) for p in must] for _, _, must in templates]
        postings, self.keys = [], []
        for t, (_, text, _) in enumerate(templates):
            words = _words(text)
            rarest = sorted(dict.fromkeys(words), key=lambda w: (-idf.get(w, math.inf), -len(w), w))[:KEYS_PER_TEMPLATE]
            self.keys.append(len(rarest))
            postings += [(int(h), t, k, i) for k, w in enumerate(rarest) for h in _hashes([w]) for i, x in enumerate(words) if x == w]
        postings.sort()
        self.word = np.array([p[0] for p in postings], np.uint64)
        self.template, self.key, self.place = (np.array([p[i] for p in postings], np.int64) for i in (1, 2, 3))

    def scan(self, texts: pa.Array) -> dict[str, object]:
        """Phrase places and labels of a slice of texts."""
        words = Words(texts, lower=True, word_bytes=WORD_BYTES)
        hashes = words.hashes()
        n = len(texts)
        labels: list[set[str]] = [set() for _ in range(n)]
        found = [phrase_places(hashes, words.doc, phrase) for phrase in self.phrases]
        for at, label in zip(found, self.phrase_labels, strict=True):
            for doc in np.unique(words.doc[at]):
                labels[doc].add(label)
        base = [",".join(sorted(x)) for x in labels]
        places = np.sort(np.concatenate([*found, np.zeros(0, np.int64)])).astype(np.int64)
        doc = words.doc[places]
        first = np.searchsorted(doc, np.arange(n + 1))
        has = np.diff(first) > 0
        within = places - words.first[doc]
        ends = [np.where(has, within[np.minimum(i, max(0, len(within) - 1))], 0) if len(within) else np.zeros(n, np.int64) for i in (first[:-1], first[1:] - 1)]
        score = has.astype(float)
        for row, template, share in self.matches(words, hashes):
            labels[row].add(self.labels[template])
            score[row] = max(score[row], share)
        return {
            "n_words": words.count,
            "n_base": np.diff(first),
            "first_word": pa.array(ends[0], pa.int64(), mask=~has),
            "last_word": pa.array(ends[1], pa.int64(), mask=~has),
            "base_labels": base,
            "labels": [",".join(sorted(x)) for x in labels],
            "score": score,
        }

    def matches(self, words: Words, hashes: np.ndarray) -> list[tuple[int, int, float]]:
        """Text row, template and share of agreeing keys of every verified match."""
        if not len(self.word) or not len(hashes):
            return []
        low, high = np.searchsorted(self.word, hashes), np.searchsorted(self.word, hashes, "right")
        hit = np.flatnonzero(high > low)
        count = high[hit] - low[hit]
        word = np.repeat(hit, count)
        posting = np.repeat(low[hit] - np.concatenate(([0], np.cumsum(count)[:-1])), count) + np.arange(count.sum())
        template, start = self.template[posting], word - self.place[posting]
        order = np.lexsort((start, template, words.doc[word]))
        word, posting, template, start = word[order], posting[order], template[order], start[order]
        doc = words.doc[word]
        new = np.ones(len(word), bool)
        new[1:] = (doc[1:] != doc[:-1]) | (template[1:] != template[:-1]) | (start[1:] - start[:-1] > SLACK)
        run = np.cumsum(new) - 1
        agreeing = np.bincount(np.unique(run * KEYS_PER_TEMPLATE + self.key[posting]) // KEYS_PER_TEMPLATE)
        head = np.flatnonzero(new)
        share = agreeing / np.array(self.keys)[template[head]]
        out = []
        for i in np.flatnonzero(share >= LEAST_AGREEMENT):
            row, t, at = int(doc[head[i]]), int(template[head[i]]), int(start[head[i]])
            low_word = max(at - SLACK * KEYS_PER_TEMPLATE, int(words.first[row]))
            near = slice(low_word, min(at + int(self.lengths[t]) + SLACK * KEYS_PER_TEMPLATE, int(words.first[row + 1])))
            if all(len(phrase_places(hashes[near], words.doc[near], phrase)) for phrase in self.mandatory[t]):
                out.append((row, t, float(share[i])))
        return out


def phrase_places(hashes: np.ndarray, doc: np.ndarray, phrase: np.ndarray) -> np.ndarray:
    """First word of each place where the words of ``phrase`` stand consecutively in one text."""
    n = len(phrase)
    at = np.flatnonzero(hashes[: max(0, len(hashes) - n + 1)] == phrase[0])
    for k in range(1, n):
        at = at[hashes[at + k] == phrase[k]]
    return at[doc[at] == doc[at + n - 1]]


def word_idf(documents: DataFrame, vocabulary: list[str], text: str = "text") -> dict[str, float]:
    """IDF of the licence words over all documents; each slice of texts sends one row per word it holds."""
    order = np.argsort(_hashes(vocabulary))
    known = _hashes(vocabulary)[order]

    def count(batches):
        total, rows = np.zeros(len(known), np.int64), 0
        for batch in batches:
            for part in slices(batch, 0):
                words = Words(part.column(0), lower=True, word_bytes=WORD_BYTES)
                hashes = words.hashes()
                at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
                hit = known[at] == hashes
                total += np.bincount(np.unique(words.doc[hit] * len(known) + at[hit]) % len(known), minlength=len(known))
                rows += part.num_rows
        yield pa.RecordBatch.from_arrays([pa.array(np.append(order, -1)), pa.array(np.append(total, rows))], names=["word", "n"])

    texts = documents.select(F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"))
    found = {r["word"]: r["n"] for r in texts.mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).collect()}
    return {w: math.log((1 + found.get(-1, 0)) / (1 + found.get(i, 0))) for i, w in enumerate(vocabulary)}


def scan_licences(
    documents: DataFrame, text: str = "text", keep: list[str] | None = None, templates: list[tuple[str, str, list[str]]] | None = None, phrases: dict[str, str] | None = None
) -> DataFrame:
    """Add phrase counts and places, ``base_labels``, ``labels`` and ``score`` (share of agreeing keys) to every document.

    A null text reads as empty: no words, no labels, null places, score 0.  Equal rows get equal results; input columns
    named like a result are replaced.
    """
    templates = TEMPLATES if templates is None else templates
    vocabulary = sorted({w for _, t, _ in templates for w in _words(t)})
    index = Index(templates, PHRASES if phrases is None else phrases, word_idf(documents, vocabulary, text) if vocabulary else None)
    shared = documents.sparkSession.sparkContext.broadcast(index)
    schema = "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"
    return map_texts(documents, text, lambda texts: shared.value.scan(texts), schema, keep)


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licence labels of every document, to keep restricted text out of training."""
    return scan_licences(read(spark, folder, "documents"), keep=["doc_id"])
