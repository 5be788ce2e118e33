"""Count tokens by section from one encoding of each document.

Encoding sections one by one gives other tokens than the whole document has. So a document is encoded once, each
token's span follows from the lengths of the tokens before it, and the spans are joined to those of the sections. A
token that crosses a boundary counts for the section that holds its first byte, so sections add up to the document.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame

from depotflow.llm.tables import id_and_text

#: How byte-level BPE vocabularies of this kind split text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_SCHEMA = "doc_id long, section long, first_char long, n_chars long, n_tokens long, doc_tokens long"


def read_ranks(path: str) -> dict[bytes, int]:
    """A ``.tiktoken`` vocabulary: a token in Base64 and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


class ByteEncoder:
    """Encodes text by a byte-level vocabulary, with the same result whatever its length."""

    #: White space from this length on is encoded apart: the pattern would step back through it one by one.
    LONG = 10_000

    def __init__(self, ranks: dict[bytes, int]):
        encoding = lambda pattern: tiktoken.Encoding("bytes", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
        self.words, self.white = encoding(PATTERN), encoding(r"\s+")
        self.gaps = re.compile("[ \t-\r\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{%d,}" % self.LONG)

    def encode(self, text: str) -> np.ndarray:
        if len(text) < self.LONG:
            return self.words.encode_to_numpy(text)
        parts, start = [], 0
        for gap in self.gaps.finditer(text):  # its last character belongs to the word after it
            end = gap.end() - (gap.end() < len(text))
            parts += [self.words.encode_to_numpy(text[start:gap.start()]), self.white.encode_to_numpy(text[gap.start():end])]
            start = end
        return np.concatenate([*parts, self.words.encode_to_numpy(text[start:])])


def section_starts(text: bytes) -> np.ndarray:
    """First byte of each section: a line with its line feed. An empty text has one empty section."""
    after = np.flatnonzero(np.frombuffer(text, np.uint8) == 0x0A) + 1
    return np.concatenate(([0], after[after < len(text)]))


def attribute(sizes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Tokens per section, from the tokens' lengths in bytes and the sections' first bytes."""
    first = np.cumsum(sizes) - sizes
    return np.bincount(np.searchsorted(starts, first, "right") - 1, minlength=len(starts))


def tokens_by_section(docs: DataFrame, vocabulary: str) -> DataFrame:
    """One row for each line of each document: ``doc_id, section, first_char, n_chars, n_tokens, doc_tokens``.

    ``vocabulary`` is the path of a byte-level ``.tiktoken`` file on the machine that starts the job; workers get its
    contents. Sections are numbered from 0 and tile the text, line feeds included; ``n_tokens`` of a document's
    sections add up to ``doc_tokens``. Null or empty texts have one section without tokens. Special tokens' names are
    ordinary text. Other columns are ignored, and repeated rows give their sections each. An empty table gives no rows.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(vocabulary))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ByteEncoder(ranks.value)
        length = np.zeros(max(ranks.value.values()) + 1, np.int64)
        for token, rank in ranks.value.items():
            length[rank] = len(token)

        def frame(ids: list, parts: list) -> pa.RecordBatch:
            columns = [np.concatenate(c) for c in zip(*parts)]
            owner = pa.array(np.repeat(np.arange(len(ids)), [len(p[0]) for p in parts]))
            return pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()).take(owner), *map(pa.array, columns)],
                                              ["doc_id", "section", "first_char", "n_chars", "n_tokens", "doc_tokens"])

        for batch in batches:
            ids, parts = [], []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                text = text.as_py()
                data = text.encode()
                tokens = length[encoder.encode(text)]
                starts = section_starts(data)
                chars = np.append(0, np.cumsum((np.frombuffer(data, np.uint8) & 0xC0) != 0x80))
                bounds = chars[np.append(starts, len(data))]
                ids.append(doc_id)
                parts.append((np.arange(len(starts)), bounds[:-1], np.diff(bounds), attribute(tokens, starts),
                              np.full(len(starts), len(tokens))))
                if len(ids) == 1000:
                    yield frame(ids, parts)
                    ids, parts = [], []
            if ids:
                yield frame(ids, parts)

    return id_and_text(docs).mapInArrow(count, _SCHEMA)
