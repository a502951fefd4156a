"""Documents that contain benchmark items, by latent semantic retrieval.

Passages of the corpus and the benchmark's items form a TF-IDF matrix.  A
randomised singular value decomposition, summed up over the tasks, gives a space
of few dimensions that relates words which occur together.  Every passage of every
document is compared with every item: the item's own words count in full, related
ones as far as the latent space brings them in, so that the score is never below
the plain cosine, however many items share the space.  Passages with a high score
are candidates; a candidate is a leak if the
longest common subsequence covers most of the item, and most of its closing part,
the answer, as well.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast.llm.text import BYTE_CODES, SpanHasher, lowered, row_numbers, runs, slices, text_bytes

_STEP = 8
_SCALES = (2, 4, 7)
#: Highest weight of a word, and that of rare words outside the benchmark; a larger corpus doesn't raise it.
_RARE = 7.0
#: Words of a piece: longer items are searched for in pieces, none of which outgrows a passage by much.
_PIECE = 128
#: Pieces whose weights form one dense table.
_GROUP = 256
#: Most frequent benchmark words, which make up most of a passage: their weights are multiplied as dense tables.
_DENSE = 1024
_WORD = np.zeros(256, bool)
_WORD[48:58] = _WORD[65:91] = _WORD[97:123] = _WORD[128:] = True
_SENTENCE = re.compile(r"(?<=[.?!:])\s+")


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, without case and punctuation, and each text's bounds."""
    data, offsets = text_bytes(texts)
    starts, ends, bounds = runs(_WORD[data], offsets)
    return SpanHasher(BYTE_CODES[lowered(data)])(starts, ends), bounds


def _places(words: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    """Each token's place in the sorted vocabulary, or the vocabulary's length if it isn't there."""
    at = np.minimum(np.searchsorted(words, tokens), len(words) - 1)
    return np.where(words[at] == tokens, at, len(words))


@dataclass
class Group:
    """Some of the pieces: each word's row in ``weights``, whose columns are the pieces; the last row is for all other words."""

    rows: np.ndarray
    weights: np.ndarray
    longest: float


@dataclass
class Index:
    """Benchmark items, and what is needed to compare passages with them.

    ``owners`` has the item of each piece.  For the word at place ``w``, the items that
    hold it and how often are ``holders`` and ``times`` from ``edges[w]`` to ``edges[w + 1]``.
    """

    words: np.ndarray
    idf: np.ndarray
    ids: list
    items: list[np.ndarray]
    answers: list[int]
    groups: list[Group]
    owners: np.ndarray
    edges: np.ndarray
    holders: np.ndarray
    times: np.ndarray

    def possible(self, places: np.ndarray, bounds: np.ndarray, covered: float) -> np.ndarray:
        """Which texts have at least the ``covered`` share of an item's words, in any order: a row for each text."""
        n_words, n_items = len(self.words), len(self.items)
        known = np.flatnonzero(places < n_words)
        pairs = np.unique(row_numbers(bounds)[known] * np.int64(n_words) + places[known])
        text, word = pairs // n_words, pairs % n_words
        sizes = self.edges[word + 1] - self.edges[word]
        at = np.arange(sizes.sum()) + np.repeat(self.edges[word] - np.cumsum(sizes) + sizes, sizes)
        held = np.bincount(np.repeat(text, sizes) * n_items + self.holders[at], self.times[at], (len(bounds) - 1) * n_items)
        return held.reshape(-1, n_items) >= covered * np.array([len(x) for x in self.items])


def _common(first: np.ndarray, second: np.ndarray) -> int:
    """Positions of the first sequence that lie on a longest common subsequence with the second, as set bits."""
    masks: dict[int, int] = {}
    for i, x in enumerate(first.tolist()):
        masks[x] = masks.get(x, 0) | 1 << i
    full = (1 << len(first)) - 1
    row = full
    for y in second.tolist():
        hit = row & masks.get(y, 0)
        row = ((row + hit) | (row - hit)) & full
    return full & ~row


def _sum_rows(rows: DataFrame, size: int) -> np.ndarray:
    """Add up packed float arrays by stripe, so that the driver gets each stripe once."""
    schema = T.StructType([T.StructField("stripe", T.LongType()), T.StructField("values", T.BinaryType())])

    def add(table: pa.Table) -> pa.Table:
        total = np.sum([np.frombuffer(x.as_py()) for x in table.column("values")], axis=0)
        return pa.table([pa.array([table.column("stripe")[0].as_py()], pa.int64()), pa.array([total.tobytes()], pa.binary())], names=schema.names)

    found = sorted(rows.groupBy("stripe").applyInArrow(add, schema).collect())
    return np.concatenate([np.frombuffer(v) for _, v in found]) if found else np.zeros(size)


_STRIPES = T.StructType([T.StructField("stripe", T.LongType()), T.StructField("values", T.BinaryType())])


def _striped(values: np.ndarray, width: int = 1 << 16) -> pa.RecordBatch:
    flat = values.ravel()
    cuts = range(0, len(flat), width)
    return pa.RecordBatch.from_arrays([pa.array(range(len(cuts)), pa.int64()), pa.array([flat[c : c + width].tobytes() for c in cuts], pa.binary())], names=_STRIPES.names)


def _add_projected(total: np.ndarray, rows: np.ndarray, words: np.ndarray, values: np.ndarray, probe: np.ndarray, often: np.ndarray) -> None:
    """Add ``V.T @ (V @ probe)`` to ``total``, for the matrix ``V`` with these values, sorted by row; those of one cell add up.

    The columns of the words in ``often`` are multiplied as dense tables, all others value by value.
    """
    column = np.full(len(probe), -1)
    column[often] = np.arange(len(often))
    column = column[words]
    n_rows = int(rows[-1]) + 1 if len(rows) else 0
    for low in range(0, n_rows, 512):
        size = min(512, n_rows - low)
        here = np.arange(*np.searchsorted(rows, [low, low + size]))
        at = here[column[here] >= 0]
        table = np.bincount((rows[at] - low) * len(often) + column[at], values[at], size * len(often)).reshape(size, -1).astype(np.float32)
        projected = table @ probe[often]
        at = here[column[here] < 0]
        if len(at):
            row, word, value = rows[at] - low, words[at], values[at, None]
            firsts = np.flatnonzero(np.diff(row, prepend=-1))
            projected[row[firsts]] += np.add.reduceat(value * probe[word], firsts)
            by_word = np.argsort(word, kind="stable")
            firsts = np.flatnonzero(np.diff(word[by_word], prepend=-1))
            total[word[by_word][firsts]] += np.add.reduceat(value[by_word] * projected[row[by_word]], firsts)
        total[often] += table.T @ projected


def build_index(documents: DataFrame, ids: list, texts: list[str], dimensions: int = 96) -> Index:
    """Document frequencies and the decomposition, both from all documents and all items."""
    tokens, bounds = _tokens(pa.array(texts, pa.string()))
    words = np.unique(tokens)
    n_words = len(words)

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(n_words + 1)
        for batch in batches:
            for part in slices(batch, "text"):
                own, own_bounds = _tokens(part.column("text"))
                places = _places(words, own)
                pairs = np.unique(row_numbers(own_bounds) * np.int64(n_words + 1) + places) % (n_words + 1)
                found += np.bincount(pairs, minlength=n_words + 1)
                found[n_words] += part.num_rows - (pairs == n_words).sum()
        yield _striped(found)

    counts = _sum_rows(documents.select("text").mapInArrow(frequencies, _STRIPES), n_words + 1)
    rows = max(1.0, counts[-1])
    idf = np.minimum(np.append(np.log((rows + 1) / (counts[:-1] + 1)) + 0.1, np.log(rows + 1)), _RARE)

    at = np.searchsorted(words, tokens)
    edges = np.concatenate([np.arange(a, b, _PIECE) for a, b in zip(bounds, bounds[1:])])
    owners = row_numbers(bounds)[edges]
    edges = np.append(edges, len(tokens))
    item_rows = np.zeros((len(owners), n_words))
    np.add.at(item_rows, (row_numbers(edges), at), idf[at])
    item_rows /= np.maximum(np.linalg.norm(item_rows, axis=1, keepdims=True), 1e-12)
    dimensions = min(dimensions, n_words)
    probe = np.random.default_rng(3).normal(size=(n_words, dimensions))
    probe32, often = probe.astype(np.float32), np.argsort(-counts[:-1], kind="stable")[:_DENSE]

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, passages = np.zeros((n_words, dimensions)), 0
        for batch in batches:
            for part in slices(batch, "text"):
                own, own_bounds = _tokens(part.column("text"))
                if not len(own):
                    continue
                places = _places(words, own)
                starts = np.unique(np.concatenate([own_bounds[:-1][np.diff(own_bounds) > 0], np.arange(0, len(own), 6 * _STEP)]))
                group = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(own))))
                norms = np.sqrt(np.add.reduceat(idf[places] ** 2, starts))
                known = np.flatnonzero(places < n_words)
                rows_at, words_at = group[known], places[known]
                _add_projected(total, rows_at, words_at, (idf[words_at] / norms[rows_at]).astype(np.float32), probe32, often)
                passages += len(starts)
        yield _striped(np.append(total.ravel(), passages))

    # Each task sends a whole projection, so their number is tied to the cluster, not to the corpus.
    tasks = 4 * documents.sparkSession.sparkContext.defaultParallelism
    summed = _sum_rows(documents.select("text").coalesce(tasks).mapInArrow(project, _STRIPES), n_words * dimensions + 1)
    passages = max(1.0, summed[-1])
    corpus = summed[:-1].reshape(n_words, dimensions) / passages
    own = item_rows.T @ (item_rows @ probe) / len(owners)
    basis = np.linalg.qr(0.1 * corpus + own)[0]
    last = [_tokens(pa.array([_SENTENCE.split(t.strip())[-1]]))[1][-1] for t in texts]
    cut = [at[a:b] for a, b in zip(bounds, bounds[1:])]
    groups = []
    for low in range(0, len(owners), _GROUP):
        own = np.unique(at[edges[low] : edges[min(low + _GROUP, len(owners))]])
        exact = item_rows[low : low + _GROUP]
        weights = np.maximum(exact[:, own], (exact @ basis) @ basis[own].T)
        places = np.full(n_words + 2, len(own), np.int32)
        places[own] = np.arange(len(own))
        table = np.vstack([weights.T * idf[own, None], np.zeros((1, len(weights)))]).astype(np.float32)
        groups.append(Group(places, table, float(np.linalg.norm(weights, axis=1).max())))
    cells, times = np.unique(at * np.int64(len(texts)) + row_numbers(bounds), return_counts=True)
    word_edges = np.searchsorted(cells // len(texts), np.arange(n_words + 1))
    return Index(words, idf, ids, cut, [int(x) for x in last], groups, owners, word_edges, cells % len(texts), times)


def _passages(index: Index, places: np.ndarray, bounds: np.ndarray, cosine: float) -> tuple[np.ndarray, ...]:
    """All passages similar to a piece of an item: text, piece, score, first and last token.

    A passage's score is no higher than the part of it that the group's words
    cover allows, so passages of mostly foreign words are left out before.
    """
    lengths = np.diff(bounds)
    steps = -(-lengths // _STEP)
    edge = np.concatenate([[0], np.cumsum(steps)])
    starts = np.arange(edge[-1]) * _STEP + np.repeat(bounds[:-1] - edge[:-1] * _STEP, steps)
    padded = np.full((edge[-1], _STEP), len(index.words) + 1, places.dtype)
    padded.ravel()[np.arange(len(places)) + np.repeat(edge[:-1] * _STEP - bounds[:-1], lengths)] = places
    weight = np.append(index.idf**2, 0.0)
    cells = np.arange(len(starts))
    ends = [np.minimum(cells + scale, np.repeat(edge[1:], steps)) for scale in _SCALES]

    def summed(values: np.ndarray) -> list[np.ndarray]:
        sums = np.concatenate([[0.0], np.cumsum(values)])
        return [sums[end] - sums[:-1] for end in ends]

    norms = summed(weight[padded].sum(axis=1))
    found = []
    for number, group in enumerate(index.groups):
        rows = group.rows[padded]
        known = summed(np.where(group.rows < len(group.weights) - 1, weight, 0.0)[padded].sum(axis=1))
        near = [scale * k * group.longest**2 >= cosine**2 * n for scale, k, n in zip(_SCALES, known, norms)]
        edges = np.zeros(len(cells) + 1, np.int64)
        for own, end in zip(near, ends):
            edges[:-1] += own
            np.subtract.at(edges, end[own], 1)
        needed = np.cumsum(edges[:-1]) > 0
        at_needed = np.concatenate([[0], np.cumsum(needed)])
        needed = np.flatnonzero(needed)
        for low in range(0, len(needed), 2048):
            part = rows[needed[low : low + 2048 + _SCALES[-1]]]
            sums = np.zeros((len(part) + 1, group.weights.shape[1]), np.float32)
            for column in part.T:
                sums[1:] += group.weights[column]
            np.cumsum(sums, axis=0, out=sums)
            own = needed[low : low + 2048]
            for is_near, end, norm in zip(near, ends, norms):
                first = own[is_near[own]]
                similar = sums[at_needed[end[first]] - low] - sums[at_needed[first] - low]
                length = np.sqrt(norm[first]).astype(np.float32)
                p, i = np.nonzero(similar >= cosine * length[:, None])
                cell = first[p]
                found.append((cell, i + number * _GROUP, similar[p, i] / length[p], end[cell]))
    if not found:
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    cell, item, score, end = map(np.concatenate, zip(*found))
    text = row_numbers(edge)[cell]
    return text, item, score, starts[cell], np.minimum(starts[cell] + (end - cell) * _STEP, bounds[text + 1])


def _candidates(index: Index, places: np.ndarray, bounds: np.ndarray, cosine: float) -> Iterator[tuple[int, int, float, int, int]]:
    """Text, piece, score, first and last token of every similar passage that lies in no other one similar to the same piece."""
    text, item, score, first, last = _passages(index, places, bounds, cosine)
    order = np.lexsort((-last, first, item))
    text, item, score, first, last = (x[order] for x in (text, item, score, first, last))
    reach = np.maximum.accumulate(last + item * (len(places) + 1))
    new = np.ones(len(item), bool)
    new[1:] = reach[1:] > reach[:-1]
    groups = np.flatnonzero(new)
    score = np.maximum.reduceat(score, groups) if len(groups) else score
    yield from zip(*(x.tolist() for x in (text[new], item[new], np.minimum(score, 1.0), first[new], last[new])))


def _copies_of_short_items(index: Index, places: np.ndarray, bounds: np.ndarray, possible: np.ndarray) -> dict[tuple[int, int], tuple[float, float, float]]:
    """Texts that hold an item shorter than any passage word for word: its words may be too common for a similar passage."""
    found = {}
    for row, i in zip(*(x.tolist() for x in np.nonzero(possible))):
        item, own = index.items[i], places[bounds[row] : bounds[row + 1]]
        if len(item) < _SCALES[0] * _STEP and len(item) <= len(own):
            starts = np.arange(len(own) - len(item) + 1)
            for k, word in enumerate(item):
                starts = starts[own[starts + k] == word]
            if len(starts):
                found[row, i] = (1.0, 1.0, 1.0)
    return found


def find_leaks(
    documents: DataFrame, benchmark: DataFrame, cosine: float = 0.35, covered: float = 0.7, answered: float = 0.5, items_at_once: int = 2_000
) -> DataFrame:
    """``(doc_id, item_id, cosine, item_share, answer_share)`` for each document that holds an item.

    ``covered`` and ``answered`` are the least shares of the item's and of its last
    sentence's words on the longest common subsequence.  Every similar passage is
    checked, and the one that holds most of the item reported.  Texts without the
    ``covered`` share of an item's words cannot hold it and are passed over.  The benchmark is read in
    blocks of ``items_at_once``, each compared with all documents.  Items without
    words and null texts match nothing.
    """
    schema = T.StructType(
        [documents.schema["doc_id"], T.StructField("item_id", benchmark.schema["item_id"].dataType)]
        + [T.StructField(c, T.DoubleType()) for c in ("cosine", "item_share", "answer_share")]
    )
    schema = T.StructType([T.StructField(f.name, f.dataType) for f in schema])

    def search(index: Index) -> DataFrame:
        shared = documents.sparkSession.sparkContext.broadcast(index)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            ix = shared.value
            for batch in batches:
                for part in slices(batch, "text"):
                    tokens, bounds = _tokens(part.column("text"))
                    places = _places(ix.words, tokens)
                    possible = ix.possible(places, bounds, covered)
                    found = _copies_of_short_items(ix, places, bounds, possible)
                    chosen = np.flatnonzero(possible.any(axis=1))
                    places = places[np.isin(row_numbers(bounds), chosen)]
                    sizes = np.diff(bounds)[chosen]
                    bounds = np.concatenate([[0], np.cumsum(sizes)])
                    for place, piece, value, first, last in _candidates(ix, places, bounds, cosine):
                        row, i = int(chosen[place]), int(ix.owners[piece])
                        if not possible[row, i]:
                            continue
                        item, answer = ix.items[i], ix.answers[i]
                        best = found.get((row, i), (0.0, 0.0, 0.0))
                        if best[:2] == (1.0, 1.0):
                            continue
                        around = places[max(int(bounds[place]), first - len(item)) : min(int(bounds[place + 1]), last + len(item))]
                        common = _common(item, around)
                        share, end = common.bit_count() / len(item), (common >> (len(item) - answer)).bit_count() / max(1, answer)
                        if share >= covered and end >= answered:
                            found[row, i] = max(best, (share, end, value))
                    if found:
                        rows, *columns = zip(*((row, ix.ids[i], value, share, end) for (row, i), (share, end, value) in found.items()))
                        ids = part.column("doc_id").take(pa.array(rows))
                        yield pa.RecordBatch.from_arrays([ids, *map(pa.array, columns)], names=schema.names)

        return documents.select("doc_id", "text").mapInArrow(run, schema)

    leaks = documents.sparkSession.createDataFrame([], schema)
    block: list[tuple] = []

    def flush() -> None:
        nonlocal leaks
        if block:
            ids, texts = map(list, zip(*block))
            leaks = leaks.unionByName(search(build_index(documents, ids, texts)))
            block.clear()

    for row in benchmark.select("item_id", "text").where(F.col("text").rlike(r"[\p{L}\p{N}]")).toLocalIterator():
        block.append(tuple(row))
        if len(block) == items_at_once:
            flush()
    flush()
    return leaks


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and how much of it was found."""
    return find_leaks(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
