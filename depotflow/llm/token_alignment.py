"""Alignment of two tokenizers over a corpus.

Both tokenizers cut the same bytes, so a token of one overlaps one or more of the other. ``pandas.merge_asof`` finds for
each token's first byte the token of the other side that covers it; both directions together give all overlaps. Where
both sides end a token at the same byte, a group ends that one side can replace by the other.

Which tokens correspond is a matter of the whole corpus: a pair of ids counts the documents that hold it linked. Each
block of documents asks for its own pairs once, so the counts travel by block and not by token.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from depotflow.llm.tables import id_and_text, stored
from depotflow.llm.token_counts import ByteEncoder, read_ranks
from depotflow.llm.words import blocks

#: Bytes of text that are aligned at once; a longer text is a block of its own.
BLOCK_BYTES = 6 << 20

#: Bytes that the piece tokenizer gets in one string. It slows down on longer ones.
PIECE_BYTES = 1 << 15


def _spread(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """All places of the stretches that begin at ``starts`` and hold ``counts`` places."""
    ends = np.cumsum(counts)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + counts, counts)


class PieceEncoder:
    """Encodes texts by a SentencePiece model, each different word of a block once.

    No piece goes on after a space that follows another character, so words with their leading spaces are encoded on
    their own. A model with such pieces gets whole texts.
    """

    def __init__(self, model: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = [self.model.id_to_piece(i) for i in range(len(self.model))]
        self.bytes = [bytes([int(p[3:5], 16)]) if self.model.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        self.lengths = np.array([len(b) for b in self.bytes])
        self.blank = self.model.piece_to_id("▁")
        self.by_word = not any("▁" in p.lstrip("▁") for p in pieces)

    def _encode(self, units: list[bytes]) -> list[list[int]]:
        """Tokens of each unit, without its first space, which the model adds itself, but not to an empty string."""
        found = self.model.encode([u[1:].decode(errors="replace") for u in units], num_threads=1)
        return [[self.blank] if u == b" " else own for u, own in zip(units, found)]

    def encode(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Tokens of texts that each start with a space, the number of each text's tokens, and whether they spell it.

        Text k is ``data[bounds[k]:bounds[k + 1]]``.
        """
        space = data == 0x20
        fresh = space & ~np.append(False, space[:-1]) if self.by_word else np.zeros(len(data), bool)
        fresh[bounds[:-1]] = True
        starts = np.flatnonzero(fresh)
        words = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(np.append(starts, len(data))), pa.py_buffer(data)])
        words = words.dictionary_encode()
        places, known = words.indices.to_numpy(), words.dictionary
        ends = np.cumsum(pc.binary_length(known).to_numpy())
        known = known.to_pylist()
        # Blanks at a text's end would run into the next word's, so they are encoded apart.
        blank = np.array([k for k, word in enumerate(known) if not word.strip(b" ")], np.int64)
        cuts = np.unique(np.concatenate([np.searchsorted(ends, np.arange(PIECE_BYTES, ends[-1], PIECE_BYTES), "right"), [0, len(known)], blank, blank + 1]))
        tokens, counts, spelt = [], np.zeros(len(known), np.int64), np.ones(len(known), bool)
        parts = [b"".join(known[a:b]) for a, b in zip(cuts[:-1], cuts[1:])]
        for a, b, part, found in zip(cuts[:-1], cuts[1:], parts, self._encode(parts)):
            if b"".join(map(self.bytes.__getitem__, found)) == part:
                found = np.array(found, np.int32)
                starts_at = np.cumsum(self.lengths[found]) - self.lengths[found]
                word_ends = ends[a:b] - (ends[a - 1] if a else 0)
                counts[a:b] = np.diff(np.searchsorted(starts_at, word_ends), prepend=0)
                tokens.append(found)
            else:  # some word is changed by the model: try each on its own
                for k, own in enumerate(self._encode(known[a:b]), a):
                    spelt[k] = b"".join(map(self.bytes.__getitem__, own)) == known[k]
                    counts[k] = len(own)
                    tokens.append(np.array(own, np.int32))
        tokens = np.concatenate(tokens)
        first = np.cumsum(counts) - counts
        owner = np.searchsorted(bounds, starts, "right") - 1
        per_text = np.bincount(owner, counts[places], len(bounds) - 1).astype(np.int64)
        good = np.bincount(owner, ~spelt[places], len(bounds) - 1) == 0
        return tokens[_spread(first[places], counts[places])], per_text, good


def overlaps(first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of tokens, one of each side, that share a byte, from both sides' first bytes over the same stretch."""
    left = pd.DataFrame({"at": first, "a": np.arange(len(first))})
    right = pd.DataFrame({"at": second, "b": np.arange(len(second))})
    under_a = pd.merge_asof(left, right, on="at")
    under_b = pd.merge_asof(right, left, on="at")
    # A token that starts where one of the other side starts has met it already, in the first direction.
    under_b = under_b[~np.isin(second, first, assume_unique=True)]
    return (np.concatenate([under_a["a"].to_numpy(), under_b["a"].to_numpy(np.int64)]),
            np.concatenate([under_a["b"].to_numpy(), under_b["b"].to_numpy(np.int64)]))


def _decimals(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Decimal digits of 0 to size-1, left-aligned with room for one more character, and how many there are."""
    names = np.char.encode(np.arange(size).astype(str))
    width = names.dtype.itemsize
    digits = np.zeros((size, width + 1), np.uint8)
    digits[:, :width] = np.frombuffer(names.tobytes(), np.uint8).reshape(size, width)
    return digits, (digits > 0).sum(axis=1)


def group_names(a: np.ndarray, b: np.ndarray, a_group: np.ndarray, b_group: np.ndarray, decimals: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """``a1,a2|b1;a3|b2,b3`` for all groups in turn, each followed by a semicolon, and each group's length in bytes."""
    digits, sizes = decimals
    groups = int(a_group[-1]) + 1 if len(a_group) else 0
    a_count, b_count = np.bincount(a_group, minlength=groups), np.bincount(b_group, minlength=groups)
    ids, marks = np.empty(len(a) + len(b), np.int32), np.full(len(a) + len(b), ord(","), np.uint8)
    ids[np.arange(len(a)) + (np.cumsum(b_count) - b_count)[a_group]] = a
    ids[np.arange(len(b)) + np.cumsum(a_count)[b_group]] = b
    ends = np.cumsum(a_count + b_count)
    marks[ends - b_count - 1] = ord("|")
    marks[ends - 1] = ord(";")
    text, length = digits[ids], sizes[ids]
    text[np.arange(len(ids)), length] = marks
    written = np.append(0, np.cumsum(length + 1))
    return text[text > 0], np.diff(written[np.append(0, ends)])


def align_tokens(docs: DataFrame, byte_vocabulary: str, piece_model: str) -> DataFrame:
    """How each text's tokens in two vocabularies correspond, judged by the whole corpus.

    ``byte_vocabulary`` (A) is the path of a byte-level ``.tiktoken`` file and ``piece_model`` (B) of a SentencePiece
    model, both on the machine that starts the job. Each text is encoded with a space before it. Returns for each row:

    - ``doc_id``; ``n_a`` and ``n_b``, tokens of each side;
    - ``n_groups``: stretches between two bytes at which both sides end a token;
    - ``n_links``: pairs of an A and a B token that share a byte;
    - ``n_best``: links whose pair of ids is linked in as many documents as any pair with this A id;
    - ``count_sum``: that number of documents, summed over links;
    - ``groups_sha256``: digest of the ids of each group, as from ``group_names``.

    Texts that are null or empty, or that the tokens of B don't spell (it reads U+2581 as a space), have no tokens: all
    numbers are 0, and ``groups_sha256`` is an empty string. Special tokens' names are ordinary text. Repeated rows are
    documents of their own. Other columns are ignored, and an empty table gives no rows.
    """
    context = docs.sparkSession.sparkContext
    with open(piece_model, "rb") as file:
        vocabularies = context.broadcast((read_ranks(byte_vocabulary), file.read()))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks, model = vocabularies.value
        byte_encoder, piece_encoder = ByteEncoder(ranks), PieceEncoder(model)
        a_lengths = np.zeros(max(ranks.values()) + 1, np.int64)
        a_lengths[list(ranks.values())] = [len(token) for token in ranks]
        decimals = _decimals(max(len(a_lengths), len(piece_encoder.bytes)))
        block_no = TaskContext.get().partitionId() << 33
        for batch in batches:
            for block in blocks(batch.column(1), BLOCK_BYTES):
                ids, texts = batch.column(0)[block.first:block.last], batch.column(1)[block.first:block.last]
                yield pa.RecordBatch.from_pydict({"block": pa.array([block_no]), **_align_block(
                    ids, texts, byte_encoder, piece_encoder, a_lengths, decimals)})
                block_no += 1

    schema = ("block long, docs array<struct<doc_id:long,n_a:long,n_b:long,n_groups:long,n_links:long,groups_sha256:string>>, "
              "pairs array<struct<a:int,b:int,docs:int>>, owners binary, times binary")
    aligned = stored(id_and_text(docs).mapInArrow(align, schema), "token-blocks")

    asked = aligned.select("block", F.posexplode("pairs").alias("place", "pair")).select("block", "place", "pair.*")
    counted = stored(asked.withColumn("total", F.sum("docs").over(Window.partitionBy("a", "b"))).select("block", "place", "a", "total"),
                     "token-pairs")
    # One row for each id of A: no more than its vocabulary holds.
    best = counted.groupBy("a").agg(F.max("total").alias("most"))
    answers = counted.join(F.broadcast(best), "a").groupBy("block").agg(
        F.sort_array(F.collect_list(F.struct("place", "total", (F.col("total") == F.col("most")).alias("is_best")))).alias("answers"))
    answers = answers.select("block", F.col("answers.total").alias("totals"), F.col("answers.is_best").alias("is_best"))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                found, owners, times, totals, is_best = (batch.column(c)[k] for c in range(5))
                rows = found.values
                owners, times = np.frombuffer(owners.as_py(), np.int32), np.frombuffer(times.as_py(), np.int32)
                pair = np.cumsum(owners < 0) - 1  # a negative number, less one, is the first document of the next pair
                owner = np.where(owners < 0, -owners - 1, owners)
                if totals.is_valid:
                    total, best_pair = totals.values.to_numpy(), is_best.values.to_numpy(zero_copy_only=False)
                    sums = np.bincount(owner, times * total[pair], len(rows)), np.bincount(owner, times * best_pair[pair], len(rows))
                else:
                    sums = (np.zeros(len(rows)),) * 2
                column = lambda name: rows.field(name)
                yield pa.RecordBatch.from_arrays(
                    [*(column(c) for c in ("doc_id", "n_a", "n_b", "n_groups", "n_links")), pa.array(sums[1].astype(np.int64)),
                     pa.array(sums[0].astype(np.int64)), column("groups_sha256")],
                    ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"])

    return aligned.join(answers, "block", "left").select("docs", "owners", "times", "totals", "is_best").mapInArrow(
        judge, "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string")


def _align_block(ids: pa.Array, texts: pa.Array, byte_encoder: ByteEncoder, piece_encoder: PieceEncoder, a_lengths: np.ndarray,
                 decimals: tuple[np.ndarray, np.ndarray]) -> dict[str, pa.Array]:
    """One row for a block of texts: its documents, its linked pairs of ids, and which documents hold each how often."""
    count = len(texts)
    texts = [" " + text if text else "" for text in texts.to_pylist()]
    encoded = [text.encode() for text in texts]
    sizes = np.array([len(data) for data in encoded])
    filled = np.flatnonzero(sizes)
    n_a, n_b = np.zeros(count, np.int64), np.zeros(count, np.int64)
    a = b = np.zeros(0, np.int32)
    if len(filled):
        data = np.frombuffer(b"".join(encoded), np.uint8)
        b, n_b[filled], good = piece_encoder.encode(data, np.append(0, np.cumsum(sizes[filled])))
        b = b[np.repeat(good, n_b[filled])]
        n_b[filled[~good]] = sizes[filled[~good]] = 0
        parts = [byte_encoder.encode(texts[k]) for k in filled[good]]
        n_a[filled[good]] = [len(p) for p in parts]
        a = np.concatenate(parts).astype(np.int32) if parts else a
    # Documents lie one after the other, so a place in the block also tells the document.
    a_ends, b_ends = np.cumsum(a_lengths[a]), np.cumsum(piece_encoder.lengths[b])
    both = np.intersect1d(a_ends, b_ends, assume_unique=True)
    name, lengths = group_names(a, b, np.searchsorted(both, a_ends), np.searchsorted(both, b_ends), decimals)
    doc_ends = np.cumsum(sizes)
    group_doc = np.searchsorted(doc_ends, both)
    n_groups = np.bincount(group_doc, minlength=count)
    written = np.append(0, np.cumsum(np.bincount(group_doc, lengths, count).astype(np.int64)))
    name = name.tobytes()
    digests = [hashlib.sha256(name[x:y - 1]).hexdigest() if y > x else "" for x, y in zip(written[:-1], written[1:])]

    link_a, link_b = overlaps(a_ends - a_lengths[a], b_ends - piece_encoder.lengths[b])
    owner = np.repeat(np.arange(count), n_a)[link_a]
    # Links sorted by pair and document: with at most 2^20 documents in a block, a link fits 64 bits.
    size_b = len(piece_encoder.bytes)
    links = np.sort((a[link_a].astype(np.int64) * size_b + b[link_b]) * count + owner)
    fresh = np.flatnonzero(np.append(True, links[1:] != links[:-1])[:len(links)])
    times = np.diff(np.append(fresh, len(links))).astype(np.int32)
    pair, holder = links[fresh] // count, (links[fresh] % count).astype(np.int32)
    first = np.append(True, pair[1:] != pair[:-1])[:len(pair)]
    starts = np.flatnonzero(first)
    holder[first] = -holder[first] - 1
    documents = pa.StructArray.from_arrays(
        [ids.cast(pa.int64()), *(pa.array(x.astype(np.int64)) for x in (n_a, n_b, n_groups, np.bincount(owner, minlength=count))), pa.array(digests, pa.string())],
        ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"])
    pairs = pa.StructArray.from_arrays(
        [pa.array((pair[starts] // size_b).astype(np.int32)), pa.array((pair[starts] % size_b).astype(np.int32)),
         pa.array(np.diff(np.append(starts, len(pair))).astype(np.int32))], ["a", "b", "docs"])
    whole = lambda x: pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), x)
    return {"docs": whole(documents), "pairs": whole(pairs), "owners": pa.array([holder.tobytes()], pa.binary()), "times": pa.array([times.tobytes()], pa.binary())}
