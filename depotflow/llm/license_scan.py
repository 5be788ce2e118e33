"""Find short license notices, exact and misspelt.

A notice with up to k edits holds at least one of k + 1 pieces of it unchanged. So exact search for the pieces finds
every candidate, and only there does the ``regex`` library match the whole notice with a bound on its edits.
"""

from __future__ import annotations

import bisect
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from depotflow.llm.tables import id_and_text
from depotflow.llm.words import LOWER, NON_ALNUM, blocks

#: Exact phrases and the license each one names.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}

#: Notices searched with edits, and their licenses.
NOTICES = (
    ("licensed under the mit license", "mit"),
    ("permission is hereby granted free of charge to any person obtaining a copy", "mit"),
    ("licensed under the apache license version 2", "apache-2"),
    ("licensed under cc by nc", "cc-by-nc"),
    ("creative commons attribution noncommercial", "cc-by-nc"),
    ("creative commons attribution sharealike", "cc-by-sa"),
    ("licensed under cc by sa", "cc-by-sa"),
    ("gnu general public license", "gpl"),
    ("gnu lesser general public license", "lgpl"),
    ("mozilla public license", "mpl"),
    ("redistribution and use in source and binary forms with or without modification", "bsd"),
    ("this is free and unencumbered software released into the public domain", "unlicense"),
)

#: Characters per allowed edit.
PER_EDIT = 12

_SCHEMA = ("doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, "
           "score double, spans array<struct<label: string, first_word: long, last_word: long, edits: int>>")


class NoticeFinder:
    """Searches normalised texts: words of ASCII letters, digits and all other characters, with single blanks."""

    def __init__(self, notices: Sequence[tuple[str, str]]):
        self.notices, self.seeds = [], []
        for number, (text, label) in enumerate(notices):
            notice, edits = text.encode(), len(text) // PER_EDIT
            bound = regex.compile(rb"(?be)(?<![^ ])(?:%s){e<=%d}(?![^ ])" % (regex.escape(notice, literal_spaces=True), edits))
            self.notices.append((label, len(notice), edits, bound))
            cuts = [len(notice) * i // (edits + 1) for i in range(edits + 2)]
            self.seeds += [(notice[a:b], a, number) for a, b in zip(cuts, cuts[1:])]

    def search(self, text: bytes, starts: Sequence[int]) -> dict[int, dict[tuple[int, int, str], int]]:
        """For each row of ``text`` (rows start at ``starts``): spans and labels found, with their edits."""
        found: dict[int, dict[tuple[int, int, str], int]] = {}
        for seed, offset, number in self.seeds:
            label, size, edits, bound = self.notices[number]
            at, done = text.find(seed), -1
            while at >= 0:
                row = bisect.bisect_right(starts, at) - 1
                end = starts[row + 1] - 1 if row + 1 < len(starts) else len(text)
                first = max(starts[row], at - offset - edits - 1)
                if first >= done:
                    match = bound.search(text, first, min(end, at - offset + size + edits + 1))
                    if match:
                        span, cost = (match.start(), match.end(), label), sum(match.fuzzy_counts)
                        own = found.setdefault(row, {})
                        own[span] = min(cost, own.get(span, cost))
                        done = match.end()
                at = text.find(seed, at + 1)
        return found


def scan_licenses(docs: DataFrame, phrases: Mapping[str, str] = PHRASES, notices: Sequence[tuple[str, str]] = NOTICES) -> DataFrame:
    """Licenses that each document names; one row per row of ``docs``.

    Words are runs of ASCII letters, digits and characters beyond ASCII, with A-Z in lower case. ``n_base`` counts the
    places where a phrase's words stand in a row, ``first_word`` and ``last_word`` are the smallest and largest start
    among them (null without any), ``base_labels`` their licenses. ``labels`` adds those of notices found with edits,
    ``spans`` tells where, and ``score`` is 1 for an exact find, less with edits, and 0 for none. Label lists are
    distinct, sorted and joined by commas. Null texts count as empty; other columns are ignored.
    """
    exact = [(b" " + phrase.encode() + b" ", label) for phrase, label in phrases.items()]
    blank = bytes(0x20 if NON_ALNUM[b] else int(LOWER[b]) for b in range(256))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = NoticeFinder(notices)
        for batch in batches:
            rows = []
            for block in blocks(batch.column(1)):
                data = block.data.tobytes().translate(blank)
                words = [data[a:b].split() for a, b in zip(block.offsets[:-1], block.offsets[1:])]
                texts = [b" " + b" ".join(w) + b" " for w in words]
                starts = np.concatenate(([0], np.cumsum([len(t) + 1 for t in texts])))[:-1].tolist()
                whole = b"\n".join(texts)
                present = [(p, label) for p, label in exact if p in whole]
                near = finder.search(whole, starts)
                for k, text in enumerate(texts):
                    places, base = [], set()
                    for phrase, label in present:
                        at = text.find(phrase)
                        while at >= 0:
                            places.append(text.count(b" ", 0, at))
                            base.add(label)
                            at = text.find(phrase, at + 1)
                    spans = [{"label": label, "first_word": text.count(b" ", 0, a - starts[k]) - 1,
                              "last_word": text.count(b" ", 0, b - starts[k]) - 1, "edits": edits}
                             for (a, b, label), edits in sorted(near.get(k, {}).items())]
                    score = max([1.0] * bool(places) + [1 - s["edits"] / 10 for s in spans], default=0.0)
                    rows.append((len(words[k]), len(places), min(places, default=None), max(places, default=None),
                                 ",".join(sorted(base)), ",".join(sorted(base | {s["label"] for s in spans})), score, spans))
            kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64(), pa.list_(pa.struct(
                [("label", pa.string()), ("first_word", pa.int64()), ("last_word", pa.int64()), ("edits", pa.int32())]))]
            columns = zip(*rows) if rows else [[]] * len(kinds)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, kind) for c, kind in zip(columns, kinds))],
                ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score", "spans"])

    return id_and_text(docs).mapInArrow(scan, _SCHEMA)
