"""Find benchmark passages in documents by the q-gram lemma.

An occurrence of an item of length m with at most k edits shares at least ``m - q + 1 - k * q`` q-grams with it, and
their diagonals (place in the text minus place in the item) differ by k at most. So shared q-grams are counted in
overlapping diagonal bands, only bands that reach the bound are kept, and a banded alignment confirms them.

Benchmarks are small beside the corpus: their items go to the workers in blocks of bounded size, and each block is one
pass over the documents.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from depotflow.llm.tables import id_and_text, rows_kept
from depotflow.llm.words import LOWER, SPACES, Block, blocks

#: Length of a q-gram in bytes, from 8 to 16.
Q = 12

#: Share of an item's length that may be edited.
ERROR_RATE = 0.05

#: Items with fewer bytes are common phrases as likely as leaks. They are found where they are a whole line or text.
SHORTEST = 24

#: Text of the items searched in one pass over the documents.
PASS_BYTES = 2 << 20

#: Texts are read in blocks of about this many bytes, as each byte takes some 50 bytes of arrays.
READ_BYTES = 1 << 17

_FILTER_BITS = 20


def normalised(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """A block's bytes with A-Z lower-cased and each run of white space as one blank, and the texts' offsets."""
    space = SPACES[block.data]
    repeated = np.zeros(len(space) + 1, bool)
    repeated[1:] = space
    repeated[block.offsets] = False
    keep = ~(space & repeated[:-1])
    data = LOWER[block.data]
    data[space] = 0x20
    places = np.zeros(len(keep) + 1, np.int64)
    np.cumsum(keep, out=places[1:])
    return data[keep], places[block.offsets]


def _grams(data: np.ndarray) -> np.ndarray:
    """A hash of the q-gram at every place, from its first and last eight bytes read as integers."""
    eight = np.ndarray((max(0, len(data) - 7),), "<u8", data, strides=(1,))
    count = max(0, len(data) - Q + 1)
    return (eight[:count] * np.uint64(0x9E3779B97F4A7C15)) ^ (eight[Q - 8:] * np.uint64(0xD6E8FEB86659FD93))


def _slot(grams: np.ndarray) -> np.ndarray:
    return grams >> np.uint64(64 - _FILTER_BITS)


class ItemIndex:
    """The q-grams of a bounded set of items, with the places where they occur."""

    def __init__(self, items: list[tuple[int, str]]):
        named = [(i, self._normal(text)) for i, text in items]
        short: dict[str, list[int]] = {}
        for i, text in named:
            if len(text) < SHORTEST:
                short.setdefault(text.decode(errors="replace"), []).append(i)
        self.short_names, self.short = pa.array(short, pa.string()), list(short.values())
        self.ids = [i for i, text in named if len(text) >= SHORTEST]
        self.texts = [text for _, text in named if len(text) >= SHORTEST]
        if not self.texts:
            return
        grams = [_grams(np.frombuffer(text, np.uint8)) for text in self.texts]
        every = np.concatenate(grams)
        order = np.argsort(every, kind="stable")
        self.grams, self.first = np.unique(every[order], return_index=True)
        self.first = np.append(self.first, len(every))
        self.item = np.repeat(np.arange(len(self.ids)), [len(g) for g in grams])[order]
        self.place = np.concatenate([np.arange(len(g)) for g in grams])[order]
        self.known = np.zeros(1 << _FILTER_BITS, bool)
        self.known[_slot(self.grams)] = True
        sizes = np.array([len(text) for text in self.texts])
        self.edits = np.minimum((sizes * ERROR_RATE).astype(np.int64), (sizes - Q) // Q)
        self.least = sizes - Q + 1 - self.edits * Q

    @staticmethod
    def _normal(text: str) -> bytes:
        return normalised(next(blocks(pa.array([text]))))[0].tobytes().strip(b" ")

    def find(self, texts: pa.Array) -> Iterator[tuple[int, int, int]]:
        """``row, item id, edits`` for each text of the column and item found in it."""
        if self.texts:
            for block in blocks(texts, READ_BYTES):
                yield from ((block.first + row, self.ids[item], edits) for row, item, edits in self.search(block))
        if self.short:
            lines = pc.split_pattern(texts, "\n")
            rows = np.concatenate([pc.list_parent_indices(lines).to_numpy(), np.arange(len(texts))])
            parts = pa.concat_arrays([lines.flatten(), texts])
            parts = pc.ascii_trim(pc.replace_substring_regex(pc.ascii_lower(parts), "[\\x20\\x09-\\x0D]+", " "), " ")
            at = pc.index_in(parts, self.short_names).to_numpy(zero_copy_only=False)
            for row, name in sorted({(int(rows[k]), int(at[k])) for k in np.flatnonzero(at >= 0)}):
                yield from ((row, item, 0) for item in self.short[name])

    def search(self, block: Block) -> Iterator[tuple[int, int, int]]:
        """``row, item number, edits`` for each text of the block and item found in it."""
        data, offsets = normalised(block)
        grams = _grams(data)
        at = np.flatnonzero(self.known[_slot(grams)])
        slot = np.minimum(np.searchsorted(self.grams, grams[at]), len(self.grams) - 1)
        same = self.grams[slot] == grams[at]
        at, slot = at[same], slot[same]
        count = self.first[slot + 1] - self.first[slot]
        hit = np.repeat(self.first[slot] - np.cumsum(count) + count, count) + np.arange(count.sum())
        at, item = np.repeat(at, count), self.item[hit]
        row = np.searchsorted(offsets, at, "right") - 1
        diagonal = at - offsets[row] - self.place[hit]
        width = self.edits[item] + 1
        # Bands are two widths wide and start at every width: each run of k + 1 diagonals lies in one whole.
        band = diagonal // width
        low = np.concatenate([band, band - 1])
        pair = np.tile(row * len(self.ids) + item, 2)
        order = np.lexsort((low, pair))
        pair, low = pair[order], low[order]
        fresh = np.ones(len(pair), bool)
        fresh[1:] = (pair[1:] != pair[:-1]) | (low[1:] != low[:-1])
        first = np.flatnonzero(fresh)
        shared = np.diff(np.append(first, len(pair)))
        (rows, items), lows = np.divmod(pair[first], len(self.ids)), low[first]
        best: dict[tuple[int, int], int] = {}
        for k in np.flatnonzero(shared >= self.least[items]):
            row, item = int(rows[k]), int(items[k])
            if best.get((row, item)) != 0:
                start = int(lows[k]) * (int(self.edits[item]) + 1)
                edits = self._align(data[offsets[row]:offsets[row + 1]], item, start)
                if edits <= self.edits[item]:
                    best[row, item] = min(edits, best.get((row, item), edits))
        return ((row, item, edits) for (row, item), edits in best.items())

    def _align(self, text: np.ndarray, item: int, start: int) -> int:
        """Fewest edits between the item and any stretch of the text whose diagonals lie in the band at ``start``."""
        pattern, width = self.texts[item], 2 * (int(self.edits[item]) + 1)
        if pattern in text[max(0, start):max(0, start + width + len(pattern))].tobytes():
            return 0
        steps, far = np.arange(width), len(pattern) + width
        place = start + steps
        cost = np.where((place >= 0) & (place <= len(text)), 0, far)
        for byte in pattern:
            inside = (place >= 0) & (place < len(text))
            differs = text[np.clip(place, 0, len(text) - 1)] != byte
            left_out = np.append(cost[1:] + 1, far)
            cost = np.minimum(np.where(inside, cost + differs, far), left_out)
            cost = np.minimum.accumulate(cost - steps) + steps
            place = place + 1
            cost[(place < 0) | (place > len(text))] = far
        return int(cost.min())


def _passes(benchmark: DataFrame) -> Iterator[list[tuple[int, str]]]:
    """The benchmark's items in blocks of bounded size, read one partition at a time. Blank items are left out."""
    block, size = [], 0
    for item in benchmark.select("item_id", "text").filter("item_id IS NOT NULL AND text IS NOT NULL").toLocalIterator():
        if ItemIndex._normal(item.text):
            block.append((item.item_id, item.text))
            size += len(item.text)
        if size >= PASS_BYTES:
            yield block
            block, size = [], 0
    if block:
        yield block


def _finder(items: list[tuple[int, str]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = ItemIndex(items)
        for batch in batches:
            rows, found, edits = zip(*hits) if (hits := list(index.find(batch.column(1)))) else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(found, pa.int64()), pa.array(edits, pa.int64())],
                ["doc_id", "item_id", "edits"])
    return find


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, item_id, edits`` for each document that holds a benchmark item, with up to a twentieth of it edited.

    ``benchmark`` has ``item_id`` and ``text``. Case of A-Z and the amount of white space don't count; lengths and
    edits are in UTF-8 bytes. Items under 24 bytes count only where they are a whole line or text, unedited. Blank items
    and rows without id or text are left out. Null documents count as empty. Repeated items or documents give a row
    each; other columns are ignored. No leak, an empty corpus or an empty benchmark gives an empty result.
    """
    text, schema = id_and_text(docs), "doc_id long, item_id long, edits long"
    found = [text.mapInArrow(_finder(items), schema) for items in _passes(benchmark)]
    return reduce(DataFrame.unionByName, found) if found else docs.sparkSession.createDataFrame([], schema)


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item, with all their columns."""
    def clean(items: list[tuple[int, str]]):
        def judge():
            index = ItemIndex(items)

            def stays(texts: pa.Array) -> np.ndarray:
                kept = np.ones(len(texts), bool)
                kept[[row for row, *_ in index.find(texts)]] = False
                return kept
            return stays
        return judge

    for items in _passes(benchmark):
        docs = rows_kept(docs, clean(items))
    return docs
