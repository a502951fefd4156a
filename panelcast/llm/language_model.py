"""Scoring texts with a weighted backoff automaton.

Every word is a state whose arcs are the words seen after it, and a failure arc
leads to the root, where any word is accepted.  An arc costs the smoothed
probability of its bigram; a failure arc costs what the smoothing reserves for
words not seen after the state.  Reading a text moves through the automaton once,
from left to right, and adds up the log probabilities.

The automaton of a large corpus fits no machine, so each slice of documents gets
the part that its own texts can reach.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast.llm.exchange import PACKETS, answered, packets, parts, read_answers, sliced
from panelcast.llm.text import BYTE_CODES, LOWER, SpanHasher, mix, row_numbers, row_sums, slices, text_bytes, word_spans

_END = np.uint64(0x5851F42D4C957F2D)


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Every text's word hashes followed by the end mark, and the bounds of the texts."""
    data, offsets = text_bytes(texts)
    starts, ends, bounds = word_spans(data, offsets)
    with_ends = bounds + np.arange(len(bounds))
    tokens = np.full(with_ends[-1], _END)
    tokens[np.arange(len(starts)) + row_numbers(bounds)] = SpanHasher(BYTE_CODES[LOWER[data]])(starts, ends)
    return tokens, with_ends


def _pairs(tokens: np.ndarray) -> np.ndarray:
    """A key for each token with the one before it; a text starts after an end mark."""
    before = np.concatenate([[_END], tokens[:-1]]) if len(tokens) else tokens
    return mix(before * np.uint64(0xD1342543DE82EF95) ^ tokens)


@dataclass(frozen=True)
class Totals:
    """Training tokens, distinct ones, and those seen once and twice."""

    tokens: int
    types: int
    once: int
    twice: int

    @property
    def discount(self) -> float:
        return min(0.95, max(0.05, self.once / max(1, self.once + 2 * self.twice)))


def token_totals(documents: DataFrame, training: Column) -> Totals:
    """Count the training documents' tokens; every task adds up its own before the shuffle."""
    schema = T.StructType([T.StructField("token", T.LongType()), T.StructField("n", T.LongType())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", 4 << 20):
                found, n = np.unique(_tokens(part.column("text"))[0], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n)], names=schema.names)

    n = documents.where(training).select("text").mapInArrow(count, schema).groupBy("token").agg(F.sum("n").alias("n"))
    row = n.agg(F.sum("n"), F.count("*"), F.count_if(F.col("n") == 1), F.count_if(F.col("n") == 2)).first()
    return Totals(*(x or 0 for x in row))


@dataclass
class Automaton:
    """Arc and failure weights for the tokens that a slice can read."""

    totals: Totals
    prior: float

    def root(self, count: np.ndarray) -> np.ndarray:
        """Probability of each word at the root; all unseen words share what the discount takes from the seen ones."""
        t = self.totals
        if not t.tokens:
            return np.ones(len(count))
        return np.where(count > 0, (count - t.discount) / t.tokens, t.discount * t.types / t.tokens)

    def traverse(self, count: np.ndarray, pair: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Log10 probability of each text.

        The state before a token is the word before it, whichever arc led there,
        so the weights of all steps can be found at once and summed per text.
        """
        state = np.concatenate([[0], count[:-1]]).astype(float)
        first = bounds[:-1]
        state[first] = self.starts
        at_root = self.root(count)
        failure = self.prior / (state + self.prior)
        taken = np.where(pair > 0, pair / (state + self.prior) + failure * at_root, failure * at_root)
        return row_sums(np.log10(taken), bounds)

    starts: int = 0


def score_texts(documents: DataFrame, training: Column, prior: float = 1000.0) -> DataFrame:
    """``doc_id`` with token counts, the add-one unigram score and the automaton's score of every text.

    The model learns from the rows where ``training`` holds.  ``prior`` is how many
    observations the root's opinion is worth in a state.  A null text is read as
    empty: it has the end mark alone.
    """
    totals = token_totals(documents, training)
    rows, bits = sliced(documents.select("doc_id", "text", F.coalesce(training, F.lit(False)).alias("training")))

    def keys(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
        read = [_tokens(p) for p in parts(table)]
        all_keys = np.concatenate([x for tokens, _ in read for x in (tokens, _pairs(tokens))])
        found, place = np.unique(all_keys, return_inverse=True)
        return found, place, all_keys, read

    def ask(table: pa.Table) -> pa.Table:
        found, place, _, read = keys(table)
        learns = table.column("training").to_numpy()
        counts, at, row = np.zeros(len(found), np.int64), 0, 0
        for tokens, bounds in read:
            used = np.repeat(learns[row : row + len(bounds) - 1], np.diff(bounds))
            for _ in range(2):
                counts += np.bincount(place[at : at + len(tokens)][used], minlength=len(found))
                at += len(tokens)
            row += len(bounds) - 1
        return packets(table.column("slice")[0].as_py(), found, counts, bits)

    def add_up(found: np.ndarray, counts: np.ndarray) -> np.ndarray:
        order = np.argsort(found, kind="stable")
        first = np.concatenate([[True], found[order][1:] != found[order][:-1]])
        group = np.cumsum(first) - 1
        out = np.empty(len(found), np.int64)
        out[order] = np.add.reduceat(counts[order], np.flatnonzero(first))[group]
        return out

    fields = [("doc_id", rows.schema["doc_id"].dataType)] + [(c, T.LongType()) for c in ("n_tokens", "n_known", "train_tokens")] + [(c, T.DoubleType()) for c in ("base_score", "score")]
    schema = T.StructType([T.StructField(*f) for f in fields])

    def score(table: pa.Table, answers: pa.Table) -> pa.Table:
        _, place, _, read = keys(table)
        totals_of = read_answers(answers, 0, "int64")[place]
        automaton = Automaton(totals, prior)
        columns: list[list[np.ndarray]] = [[], [], [], []]
        at = 0
        for tokens, bounds in read:
            count, pair = totals_of[at : at + len(tokens)], totals_of[at + len(tokens) : at + 2 * len(tokens)]
            at += 2 * len(tokens)
            automaton.starts = int(count[bounds[1] - 1])
            base = np.log10(count + 1.0) - np.log10(totals.tokens + totals.types + 1.0)
            for c, x in zip(columns, (np.diff(bounds), row_sums(count > 0, bounds), row_sums(base, bounds), automaton.traverse(count, pair, bounds))):
                c.append(x)
        n, known, base, own = map(np.concatenate, columns)
        return pa.table([table.column("doc_id").combine_chunks(), n, known, np.full(len(n), totals.tokens), base, own], names=schema.names)

    asked = rows.groupBy("slice").applyInArrow(ask, PACKETS)
    return rows.groupBy("slice").cogroup(answered(asked, 0, "int64", add_up).groupBy("slice")).applyInArrow(score, schema)


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's log10 probability; a seventh of the documents, by a checksum of the id, is held out."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    return score_texts(documents, ~held_out).withColumn("held_out", held_out).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )
