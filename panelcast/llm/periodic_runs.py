"""Periodic runs: passages that repeat themselves back to back, found with suffix trees.

Every run holds a Lyndon word, its root, that is the longest one starting where it
starts, in one of two orders of the words.  So each position gives two candidates,
which are extended to both sides by longest common extensions: the depth of a
lowest common ancestor in the suffix tree of the text, or of its reversal.  The
trees are built only for stretches in which a run is possible at all.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from panelcast.llm.text import BYTE_CODES, SPACE, SpanHasher, map_text, mix, row_numbers, runs, text_bytes, word_spans


class SuffixTree:
    """Ukkonen's tree of a sequence of numbers from 1 up; the end counts as smaller than all of them."""

    def __init__(self, symbols: np.ndarray):
        text = [*symbols.tolist(), 0]
        self.size = size = len(text)
        self.width = width = int(symbols.max()) + 1
        start, stop, link, depth = [0], [0], [0], [0]
        leaves: list[int] = []
        go: dict[int, int] = {}
        node = edge = length = left = 0
        for i, symbol in enumerate(text):
            left += 1
            made = 0
            while left:
                if not length:
                    edge = i
                key = node * width + text[edge]
                child = go.get(key)
                if child is None:
                    go[key] = len(start)
                    tip = node
                else:
                    first = start[child]
                    span = stop[child] - first
                    if length >= span:
                        node, edge, length = child, edge + span, length - span
                        continue
                    if text[first + length] == symbol:
                        length += 1
                        if made:
                            link[made] = node
                        break
                    tip = go[key] = len(start)
                    start.append(first)
                    stop.append(first + length)
                    link.append(0)
                    depth.append(left - 1)
                    start[child] = first + length
                    go[tip * width + text[first + length]] = child
                    go[tip * width + symbol] = len(start)
                leaves.append(len(start))
                start.append(i)
                stop.append(size)
                link.append(0)
                depth.append(0)
                if made:
                    link[made] = tip
                made = tip
                left -= 1
                if node:
                    node = link[node]
                elif length:
                    length -= 1
                    edge = i - left + 1
        self.depth = depth
        self.leaf = np.full(len(start), -1, np.int64)
        self.leaf[leaves] = np.arange(size)
        keys = np.fromiter(go.keys(), np.int64, len(go))
        self.parent, self.symbol = np.divmod(keys, width)
        self.child = np.fromiter(go.values(), np.int64, len(go))

    def tour(self, upwards: bool = True) -> tuple[np.ndarray, np.ndarray]:
        """The suffixes in order, and the depth of the ancestor that each shares with the one before it."""
        turned = self.symbol if upwards else np.where(self.symbol, self.width - self.symbol, 0)
        order = np.lexsort((-turned, self.parent))
        parent, child = self.parent[order], self.child[order].tolist()
        edges = np.searchsorted(parent, np.arange(len(self.leaf) + 1)).tolist()
        leaf, depth = self.leaf.tolist(), self.depth
        suffixes, shared = [], []
        waiting, ancestors = [0], [0]
        while waiting:
            node, low = waiting.pop(), ancestors.pop()
            while (suffix := leaf[node]) < 0:
                a, b = edges[node], edges[node + 1] - 1
                waiting += child[a:b]
                ancestors += [depth[node]] * (b - a)
                node = child[b]
            suffixes.append(suffix)
            shared.append(low)
        return np.array(suffixes), np.array(shared, np.int32)


class Extensions:
    """Longest common extensions of any two suffixes, each from two look-ups."""

    def __init__(self, suffixes: np.ndarray, shared: np.ndarray):
        self.rank = np.empty(len(suffixes), np.int64)
        self.rank[suffixes] = np.arange(len(suffixes))
        self.lows = [shared]
        while 2 << (len(self.lows) - 1) <= len(shared):
            last, half = self.lows[-1], 1 << (len(self.lows) - 1)
            self.lows.append(np.minimum(last[:-half], last[half:]))

    def __call__(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        a, b = self.rank[i], self.rank[j]
        a, b = np.minimum(a, b) + 1, np.maximum(a, b) + 1
        level = np.frexp(b - a)[1] - 1
        out = np.empty(len(i), np.int64)
        for k in np.unique(level):
            at = level == k
            out[at] = np.minimum(self.lows[k][a[at]], self.lows[k][b[at] - (1 << k)])
        return out


def _next_smaller(rank: np.ndarray) -> np.ndarray:
    """For each suffix, the next one that is smaller: the longest Lyndon word that starts here ends there."""
    ranks = rank.tolist()
    out, open_ = [0] * len(ranks), []
    for i, r in enumerate(ranks):
        while open_ and ranks[open_[-1]] > r:
            out[open_.pop()] = i
        open_.append(i)
    return np.array(out)


def find_runs(symbols: np.ndarray, shortest: int = 24, repeats: int = 3) -> np.ndarray:
    """All runs of a sequence of numbers from 1 up, as rows ``start, length, period`` by start, then period.

    A run is as long as its period allows, and at least ``shortest`` and
    ``repeats`` periods long.
    """
    size = len(symbols)
    if size < shortest:
        return np.zeros((0, 3), np.int64)
    tree = SuffixTree(symbols)
    order = tree.tour()
    ahead = Extensions(*order)
    downwards = np.empty(size + 1, np.int64)
    downwards[tree.tour(upwards=False)[0]] = np.arange(size + 1)
    begin = np.tile(np.arange(size), 2)
    after = np.concatenate([_next_smaller(r)[:size] for r in (ahead.rank, downwards)])
    inside = after < size
    begin, after = begin[inside], after[inside]
    right = ahead(begin, after)
    period = after - begin
    # The first root of a run starts within its first period, so its extension to the right is at least this long.
    likely = right > np.maximum(shortest, repeats * period) - 2 * period
    begin, after, right, period = (x[likely] for x in (begin, after, right, period))
    if not len(begin):
        return np.zeros((0, 3), np.int64)
    left = Extensions(*SuffixTree(symbols[::-1]).tour())(size - begin, size - after)
    found = np.stack([begin - left, left + period + right, period], axis=1)
    return np.unique(found[found[:, 1] >= np.maximum(shortest, repeats * period)], axis=0)


def _stretches(words: np.ndarray, bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the stretches that can hold a run: all their windows of ``width`` words occur in them again."""
    rows = row_numbers(bounds)
    windows = SpanHasher(words).windows(width)
    at = np.flatnonzero(rows[: len(windows)] == rows[width - 1 :]) if len(windows) else np.zeros(0, np.int64)
    starts = ends = np.zeros(0, np.int64)
    group = rows
    while len(at):
        keys = windows[at] ^ mix(group[at].astype(np.uint64) + np.uint64(1))
        order = np.argsort(keys, kind="stable")
        same = np.concatenate([[False], keys[order][1:] == keys[order][:-1], [False]])
        again = np.sort(at[order[same[1:] | same[:-1]]])
        change = np.zeros(len(words) + 1, np.int64)
        np.add.at(change, again, 1)
        np.subtract.at(change, again + width, 1)
        starts, ends, _ = runs(np.cumsum(change)[:-1] > 0, bounds)
        if len(again) == len(at):
            break
        at = again
        group = np.searchsorted(starts, np.arange(len(words)), "right")
    return starts, ends


_RUN = T.StructType([T.StructField(c, T.LongType()) for c in ("start", "length", "period")])


def _collapse(texts: pa.Array, shortest: int, repeats: int) -> list:
    data, offsets = text_bytes(texts)
    starts, ends, bounds = word_spans(data, offsets)
    words = SpanHasher(BYTE_CODES[data])(starts, ends)
    width = max(1, min(max(shortest, repeats * q) - 2 * q + 1 for q in range(1, shortest + 1)))
    found: list[list[dict]] = [[] for _ in texts]
    keep = np.ones(len(words) + 1, np.int64)
    for a, b in zip(*_stretches(words, bounds, width)):
        if b - a < shortest:
            continue
        row = int(np.searchsorted(bounds, a, "right")) - 1
        for start, length, period in find_runs(np.unique(words[a:b], return_inverse=True)[1] + 1, shortest, repeats).tolist():
            found[row].append({"start": int(a - bounds[row]) + start, "length": length, "period": period})
            keep[a + start + period : a + start + length] = 0

    kept = np.flatnonzero(keep[:-1])
    rows = row_numbers(bounds)[kept]
    followed = np.append(rows[1:] == rows[:-1], False) if len(kept) else np.zeros(0, bool)
    change = np.zeros(len(data) + 2, np.int64)
    change[starts[kept]] += 1
    np.subtract.at(change, ends[kept] + followed, 1)
    inside = np.cumsum(change)[: len(data)] > 0
    left = np.where(SPACE[data], np.uint8(32), data)[inside]
    sizes = np.concatenate([[0], np.cumsum(inside)])[offsets].astype(np.int32)
    collapsed = pa.StringArray.from_buffers(len(texts), pa.py_buffer(sizes.tobytes()), pa.py_buffer(left.tobytes()))
    return [np.diff(bounds), found, collapsed]


def collapse_runs(df: DataFrame, text: str = "text", keep: list[str] | None = None, shortest: int = 24, repeats: int = 3) -> DataFrame:
    """Add the number of words, the periodic runs, and the text in which each run keeps its first period only.

    Words are separated by ASCII white space and numbered from 0.  A run is a
    longest stretch in which words one period apart are equal, of at least
    ``shortest`` words and ``repeats`` periods; ``runs`` has them by start, then
    period.  A word goes if any run holds it behind its first period; those left
    are joined by single spaces.  Runs never cross texts, and repeated rows are
    treated alike.  A null or empty text has no words and an empty result.
    """
    fields = [T.StructField("n_words", T.LongType()), T.StructField("runs", T.ArrayType(_RUN)), T.StructField("collapsed", T.StringType())]
    return map_text(df, text, fields, lambda texts: _collapse(texts, shortest, repeats), keep)
