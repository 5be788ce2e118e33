"""A hierarchical Pitman-Yor language model that scores documents.

**Model.** A word is drawn in the restaurant of the word before it; each text starts after, and ends with, the end mark
(word 0). Each restaurant passes the first customer of a table on to its parent, which all of them share, and the
parent's parent spreads its mass evenly over the vocabulary and one unknown word. There are as many restaurants as
different words, so they are rows of a table, like the pairs of words that are their customers.

**Seating** is sampled by Gibbs sweeps: a sweep draws the tables of every pair anew, given the restaurants' totals of
the last one. So pairs are independent within a sweep and are spread over the cluster, and three sums pass through
Spark's driver. A pair seen once always has one table and needs no draw. Tables are averaged over the last draws.

**Scoring** needs counts of every word and pair, which no worker could hold. Documents are gathered in bundles of
bounded size, each bundle asks for its distinct words and pairs once, and gets back a row for each that is known.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depotflow.llm.tables import id_and_text, stored
from depotflow.llm.words import Words, WordHasher, blocks

#: Discount and strength of the words' restaurants and of the shared one.
DISCOUNT, STRENGTH = 0.75, 20.0
ROOT_DISCOUNT, ROOT_STRENGTH = 0.6, 20.0

#: Sweeps that only settle the totals, and draws whose tables are averaged.
SWEEPS, DRAWS = 2, 4

#: Text of a bundle of documents that is scored together.
BUNDLE_BYTES = 16 << 20

#: Customers seated one by one; later ones are seated in groups of a sixteenth of those before.
SINGLY = 32

#: Keeps the keys of pairs apart from the hashes of words.
_PAIR = 0x1E3779B97F4A7C15

_PAIR_SCHEMA = "context long, word long, n long"


def tokens(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """The words of a block with an end mark after each text, and the word before each of them."""
    word = np.insert(words.hashes, words.bounds[1:], np.uint64(0))
    return word, np.concatenate((np.zeros(1, np.uint64), word[:-1]))


def pair_keys(context: np.ndarray, word: np.ndarray) -> np.ndarray:
    """A 64-bit key of each pair of word hashes."""
    return context ^ (word << np.uint64(21)) ^ (word >> np.uint64(43)) ^ np.uint64(_PAIR)


def _pair_key() -> Column:
    """``pair_keys`` of the columns ``context`` and ``word``."""
    turned = F.shiftleft("word", 21).bitwiseXOR(F.shiftrightunsigned("word", 43))
    return F.col("context").bitwiseXOR(turned).bitwiseXOR(F.lit(_PAIR).cast("long"))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``context, word, n`` of a partition's texts, summed over as many texts as fit in memory comfortably."""
    hasher, held, parts = WordHasher(), 0, []

    def merged() -> tuple[np.ndarray, ...]:
        context, word, n = map(np.concatenate, zip(*parts))
        key = pair_keys(context, word)
        order = np.argsort(key)
        key = key[order]
        first = np.flatnonzero(np.concatenate(([True], key[1:] != key[:-1])))
        return context[order[first]], word[order[first]], np.add.reduceat(n[order], first)

    def rows() -> pa.RecordBatch:
        context, word, n = merged()
        return pa.RecordBatch.from_arrays([pa.array(context.view(np.int64)), pa.array(word.view(np.int64)), pa.array(n)],
                                          ["context", "word", "n"])

    for batch in batches:
        for block in blocks(batch.column(0)):
            word, context = tokens(hasher.words(block))
            parts.append((context, word, np.ones(len(word), np.int64)))
            held += len(word)
            if held > 4_000_000:
                parts = [merged()]
                held = len(parts[0][0])
                if held > 2_000_000:
                    yield rows()
                    parts, held = [], 0
    if parts:
        yield rows()


@dataclass(frozen=True)
class Totals:
    """Customers and tables of the shared restaurant, and the number of different words."""

    customers: float
    tables: float
    vocabulary: int

    def new_table(self) -> float:
        """Mass that the shared restaurant gives to a new table of any one word."""
        return (ROOT_STRENGTH + ROOT_DISCOUNT * self.tables) / (self.vocabulary + 1)

    def root(self, customers: np.ndarray | Column, tables: np.ndarray | Column) -> np.ndarray | Column:
        """Probability of words in the shared restaurant, from their customers and tables there."""
        return (customers - ROOT_DISCOUNT * tables + self.new_table()) / (ROOT_STRENGTH + self.customers)


def seat(counts: np.ndarray, fresh: np.ndarray, discount: float, draw: np.random.Generator) -> np.ndarray:
    """Tables of each word after seating ``counts`` customers of it, where ``fresh`` is the mass of a new table."""
    tables = np.minimum(counts, 1).astype(float)
    seated, live = 1, np.flatnonzero(counts > 1)
    while len(live):
        group = np.minimum(counts[live] - seated, max(1, seated // 16) if seated >= SINGLY else 1)
        new = fresh[live] / (fresh[live] + seated - discount * tables[live])
        tables[live] += draw.binomial(group, new)
        seated += max(1, seated // 16) if seated >= SINGLY else 1
        live = live[counts[live] > seated]
    return tables


def _seated(pairs: DataFrame, words: DataFrame, totals: Totals, sweep: int, draws: int) -> DataFrame:
    """``context, word, n, tables`` of the pairs seen more than once, with the mean of ``draws`` seatings."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                counts, fresh = batch.column(2).to_numpy(), batch.column(3).to_numpy()
                draw = _generator(batch, sweep)
                tables = sum(seat(counts, fresh, DISCOUNT, draw) for _ in range(draws)) / draws
                yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(tables)], ["context", "word", "n", "tables"])

    base = words.select("word", totals.root(F.col("customers"), F.col("tables")).alias("base"))
    mass = words.select(F.col("word").alias("context"), (STRENGTH + DISCOUNT * F.col("own_tables")).alias("mass"))
    rows = pairs.filter("n > 1").join(base, "word").join(mass, "context")
    return rows.select("context", "word", "n", (F.col("mass") * F.col("base")).alias("fresh")).mapInArrow(
        run, f"{_PAIR_SCHEMA}, tables double")


def _generator(batch: pa.RecordBatch, sweep: int) -> np.random.Generator:
    """The same draws for the same batch, however often a task runs."""
    return np.random.default_rng([sweep, len(batch), int(batch.column(0)[0].as_py()) & ((1 << 63) - 1)])


def _restaurants(words: DataFrame, seated: DataFrame, totals: Totals, sweep: int, draws: int) -> DataFrame:
    """``words`` with the totals that follow from ``seated``, and new tables in the shared restaurant."""
    columns = words.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                customers, draw = np.rint(batch.column(5).to_numpy()).astype(np.int64), _generator(batch, sweep)
                fresh = np.full(len(batch), totals.new_table())
                tables = sum(seat(customers, fresh, ROOT_DISCOUNT, draw) for _ in range(draws)) / draws
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(tables)], columns)

    side = lambda word, customers, own: F.struct(F.col(word).alias("word"), customers.alias("customers"), own.alias("own_tables"))
    none, tables = F.lit(0.0), F.col("tables")
    sums = seated.select(F.inline(F.array(side("word", tables, none), side("context", none, tables)))).groupBy("word").agg(
        F.sum("customers").alias("more"), F.sum("own_tables").alias("more_own"))
    rows = words.join(sums, "word", "left").select(
        "word", "n", "once", "own_once", (F.col("own_once") + F.coalesce("more_own", none)).alias("own_tables"),
        (F.col("once") + F.coalesce("more", none)).alias("customers"))
    return rows.mapInArrow(run, words.schema)


def _totals(words: DataFrame) -> Totals:
    sums = words.agg(F.sum("customers"), F.sum("tables"), F.count("*")).first()
    return Totals(sums[0] or 0.0, sums[1] or 0.0, sums[2])


@dataclass(frozen=True)
class LanguageModel:
    """``words``: a row for each training word with its count ``n``, its probability ``base`` in the shared restaurant,
    and the weight ``back_off`` that its own restaurant gives to the shared one; ``pairs``: a ``key`` for each training
    pair, and the customers ``seen`` of it less discounts; ``totals`` of the shared restaurant; ``tokens`` seen in
    training."""

    words: DataFrame
    pairs: DataFrame
    totals: Totals
    tokens: int


def train_language_model(docs: DataFrame) -> LanguageModel:
    """Fit the model on every whole text of ``docs``.

    Tokens are runs of characters other than ASCII white space, with A-Z in lower case, and one end per text (word 0).
    """
    counts = id_and_text(docs).select("text").mapInArrow(_count, _PAIR_SCHEMA)
    pairs = stored(counts.groupBy("context", "word").agg(F.sum("n").alias("n")), "language-model-pairs")
    # Each token but the end mark has one after it, and each text starts after the end mark: words and contexts are the
    # same, and as frequent.
    once = F.count_if(F.col("n") == 1)
    after = pairs.groupBy(F.col("context").alias("word")).agg(once.alias("own_once"), F.count("*").cast("double").alias("own_tables"))
    words = pairs.groupBy("word").agg(F.sum("n").alias("n"), once.alias("once"), F.count("*").cast("double").alias("customers"))
    words = words.join(after, "word").select("word", "n", "once", "own_once", "own_tables", "customers", F.lit(1.0).alias("tables"))
    words = stored(words, "language-model-words")
    totals = _totals(words)
    for sweep in range(SWEEPS + 1):
        draws = DRAWS if sweep == SWEEPS else 1
        seated = _seated(pairs, words, totals, sweep, draws)
        if sweep == SWEEPS:
            seated = stored(seated, "language-model-seated")
        words = stored(_restaurants(words, seated, totals, sweep, draws), "language-model-words")
        totals = _totals(words)

    key = _pair_key().alias("key")
    seen = pairs.filter("n = 1").select(key, F.lit(1 - DISCOUNT).alias("seen")).unionByName(
        seated.select(key, (F.col("n") - DISCOUNT * F.col("tables")).alias("seen")))
    back_off = (STRENGTH + DISCOUNT * F.col("own_tables")) / (STRENGTH + F.col("n"))
    known = words.select("word", "n", totals.root(F.col("customers"), F.col("tables")).alias("base"), back_off.alias("back_off"))
    return LanguageModel(known, seen, totals, words.agg(F.sum("n")).first()[0] or 0)


def _distinct_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``bundle, key`` for each word and pair of each bundle in a partition, once unless a bundle is very large."""
    hasher, known = WordHasher(), {}
    for batch in batches:
        bundle = batch.column(0).to_numpy()
        for block in blocks(batch.column(2)):
            words = hasher.words(block)
            word, context = tokens(words)
            keys, owner = pair_keys(context, word), np.repeat(bundle[block.first:block.last], np.diff(words.bounds) + 1)
            for b in np.unique(owner):
                own = owner == b
                known.setdefault(int(b), []).append(np.unique(np.concatenate((word[own], keys[own]))))
                if len(known[int(b)]) > 16:
                    known[int(b)] = [np.unique(np.concatenate(known[int(b)]))]
    for b, found in known.items():
        key = np.unique(np.concatenate(found))
        yield pa.RecordBatch.from_arrays([pa.array(np.full(len(key), b)), pa.array(key.view(np.int64))], ["bundle", "key"])


def _look_up(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of ``wanted`` are among the sorted ``keys``, and where."""
    at = np.minimum(np.searchsorted(keys, wanted), max(0, len(keys) - 1))
    found = keys[at] == wanted if len(keys) else np.zeros(len(wanted), bool)
    return found, at[found]


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id, n_tokens, n_known, base_score, score`` for every row of ``docs``.

    ``score`` is the log10 probability that the model gives the whole text and its end; ``base_score`` that of a model
    that only counts words, adding 0.5 to each. ``n_known`` tokens were seen in training. Perplexity is
    ``10 ** (-score / n_tokens)``. Null texts count as empty: one end token. Other columns are ignored.
    """
    text = id_and_text(docs)
    size = text.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bundles = size // BUNDLE_BYTES + docs.sparkSession.sparkContext.defaultParallelism
    bundled = text.select(F.pmod(F.xxhash64("doc_id", F.octet_length("text")), F.lit(bundles)).alias("bundle"), "doc_id", "text")
    bundled = bundled.repartition(bundles, "bundle")
    asked = bundled.mapInArrow(_distinct_keys, "bundle long, key long")
    # Rows of words have a count, those of pairs have none.
    known = model.words.select(F.col("word").alias("key"), "n", "base", F.col("back_off").alias("value")).unionByName(
        model.pairs.select("key", F.lit(None).cast("long").alias("n"), F.lit(None).cast("double").alias("base"), F.col("seen").alias("value")))
    answers = asked.join(known, "key").select("bundle", "key", "n", "base", "value")
    unseen = float(model.totals.root(np.zeros(1), np.zeros(1))[0])
    space = model.tokens + 0.5 * (model.totals.vocabulary + 1)

    def score(texts: pa.Table, known: pa.Table) -> pa.Table:
        key, value = known.column("key").to_numpy().view(np.uint64), known.column("value").to_numpy()
        is_word = known.column("n").is_valid().to_numpy()
        order = np.argsort(key)
        words_at, pairs_at = order[is_word[order]], order[~is_word[order]]
        word_keys, back_offs, pair_keys_, seen = key[words_at], value[words_at], key[pairs_at], value[pairs_at]
        counts = known.column("n").fill_null(0).to_numpy()[words_at]
        bases = known.column("base").fill_null(0.0).to_numpy()[words_at]
        hasher, found = WordHasher(), []
        for chunk in texts.column("text").chunks:
            for block in blocks(chunk):
                words = hasher.words(block)
                word, context = tokens(words)
                rows, lengths = len(block.offsets) - 1, np.diff(words.bounds) + 1
                row = np.repeat(np.arange(rows), lengths)
                n, chance, back_off = np.zeros(len(word)), np.full(len(word), unseen), np.ones(len(word))
                hit, at = _look_up(word_keys, word)
                n[hit], chance[hit], back_off[hit] = counts[at], bases[at], back_offs[at]
                # A token's context is the token before it, and the end mark before the first one.
                hit, at = _look_up(word_keys, np.zeros(1, np.uint64))
                start = (counts[at[0]], back_offs[at[0]]) if hit[0] else (0, 1.0)
                before, weight = np.append(start[0], n[:-1]), np.append(start[1], back_off[:-1])
                added = np.zeros(len(word))
                hit, at = _look_up(pair_keys_, pair_keys(context, word))
                added[hit] = seen[at]
                total = lambda x: np.bincount(row, x, rows)
                found.append((lengths, total(n > 0), total(np.log10((n + 0.5) / space)),
                              total(np.log10(chance * weight + added / (STRENGTH + before)))))
        tokens_, known_, base_, score_ = map(np.concatenate, zip(*found)) if found else [np.zeros(0)] * 4
        return pa.table({"doc_id": texts.column("doc_id"), "n_tokens": tokens_.astype(np.int64), "n_known": known_.astype(np.int64),
                         "base_score": base_, "score": score_})

    return bundled.groupBy("bundle").cogroup(answers.groupBy("bundle")).applyInArrow(
        score, "doc_id long, n_tokens long, n_known long, base_score double, score double")
