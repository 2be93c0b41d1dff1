"""Finding licence notices in documents.

Overlapping text windows are compared with the notices by MinHash: a window
that shares a minimum with a notice is a candidate, and counting the notice's
shingles around it decides. The number of minima is derived from the chance
with which a true occurrence must be found.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapforge.llm.common import table
from lapforge.llm.words import MIX, alphanumeric_words, ordered_shingles

# Licence notices as they stand in texts, by licence.
NOTICES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License"),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("all rights reserved", "All rights reserved."),
)


def minima_needed(least: float, chance: float) -> int:
    """Bands of one minimum each that find sets of similarity ``least`` with at least this chance."""
    return max(1, math.ceil(math.log(1 - chance) / math.log(1 - least))) if least < 1 else 1


class NoticeIndex:
    """The notices of one window size: their shingles, and which minima each has."""

    def __init__(self, width: int, size: int, notices: list[tuple[str, np.ndarray]], containment: float, chance: float):
        self.width, self.size, self.notices, self.containment = width, size, notices, containment
        # a window of two halves, each of ``size`` shingles, holds all of an occurrence next to other text
        fewest = min(len(s) for _, s in notices)
        self.minima = minima_needed(containment * fewest / (2 * size + (1 - containment) * fewest), chance) if size > 1 else 1
        self.keys = []
        for band in range(self.minima):
            found: dict[int, list[int]] = {}
            for i, (_, s) in enumerate(notices):
                for value in (self._mixed(s, band).min(keepdims=True) if size > 1 else s):
                    found.setdefault(int(value), []).append(i)
            self.keys.append((np.array(sorted(found), np.uint64), found))

    def _mixed(self, values: np.ndarray, band: int) -> np.ndarray:
        return (values ^ np.uint64(0xA24BAED4963EE407 * (band + 1) & (1 << 64) - 1)) * MIX

    def find(self, own: np.ndarray, ends: np.ndarray) -> Iterator[tuple[int, str, int, float]]:
        """Text, licence, first shingle and containment of each occurrence.

        ``own`` holds the shingles of several texts, one after the other, and
        ``ends`` where each of them ends.
        """
        if not len(own):
            return
        candidates = set()
        starts = np.arange(0, len(own), self.size)
        for band, (keys, found) in enumerate(self.keys):
            least = own
            if self.size > 1:
                half = np.minimum.reduceat(self._mixed(own, band), starts)
                least = np.minimum(half, np.append(half[1:], half[-1]))
            at = np.flatnonzero(keys[np.minimum(np.searchsorted(keys, least), len(keys) - 1)] == least)
            candidates.update((i, int(starts[w])) for w in at for i in found[int(least[w])])
        for i, start in sorted(candidates):
            name, notice = self.notices[i]
            # the occurrence may lie in any text that the window touches
            for text in range(int(np.searchsorted(ends, start, side="right")), int(np.searchsorted(ends, min(start + 2 * self.size, len(own)) - 1, side="right")) + 1):
                begin = int(ends[text - 1]) if text else 0
                first = max(begin, start - len(notice))
                near = own[first : min(int(ends[text]), start + 2 * self.size + len(notice))]
                inside = np.isin(near, notice)
                share = len(np.unique(near[inside])) / len(notice)
                if share >= self.containment:
                    yield text, name, first - begin + int(np.argmax(inside)), share


def find_notices(docs: DataFrame, notices: Sequence[tuple[str, str]] = NOTICES, containment: float = 0.75, chance: float = 0.999) -> DataFrame:
    """One row for each licence that a document names.

    ``docs`` needs doc_id and text; other columns are ignored. Returns doc_id,
    license, first_word (place of its first notice), n_notices (places found) and
    containment (largest share of a notice's five-word shingles). A notice of
    fewer words is one shingle. Texts without a notice, null or empty have no row.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups: dict[tuple[int, int], list[tuple[str, np.ndarray]]] = {}
        for name, text in notices:
            words = alphanumeric_words(text)
            if words:
                own = np.unique(ordered_shingles(words))
                groups.setdefault((min(5, len(words)), 1 << (len(own) - 1).bit_length()), []).append((name, own))
        indexes = [NoticeIndex(*key, group, containment, chance) for key, group in sorted(groups.items())]
        for batch in batches:
            rows = []
            for k in range(0, batch.num_rows, 256):
                part = batch.slice(k, 256)
                words = [alphanumeric_words(text.as_py()) for text in part["text"]]
                found: dict[tuple[int, str], tuple[set[int], float]] = {}
                for width in sorted({index.width for index in indexes}):
                    runs = [ordered_shingles(w, width) if len(w) >= width else np.zeros(0, np.uint64) for w in words]
                    own, ends = np.concatenate(runs), np.cumsum([len(r) for r in runs])
                    for index in indexes:
                        for text, name, first, share in index.find(own, ends) if index.width == width else ():
                            places, most = found.get((text, name), (set(), 0.0))
                            found[text, name] = places | {first}, max(most, share)
                docs = part["doc_id"].to_pylist()
                rows += [(docs[text], name, min(places), len(places), most) for (text, name), (places, most) in sorted(found.items())]
            columns = list(zip(*rows)) if rows else [()] * 5
            kinds = (pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.float64())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=["doc_id", "license", "first_word", "n_notices", "containment"])

    texts = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    return texts.mapInArrow(scan, "doc_id bigint, license string, first_word bigint, n_notices bigint, containment double")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in all documents."""
    return find_notices(table(spark, folder, "documents"))
