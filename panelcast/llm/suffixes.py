"""Exact removal of long passages that occur more than once, by blockwise suffix sorting.

Sorting all suffixes of a corpus needs many times its size.  Here a cover sample
of the suffixes is taken first: of every stretch as long as a passage, the suffix
whose opening bytes hash lowest.  Equal passages have their cover suffix at the
same place, so only suffixes that share a cover suffix can tie for the length of
a passage.  The cover suffixes are sorted bucket by bucket and ranked by all that
their passages can reach: where these surroundings agree, the ties are settled by
rank alone.  Only the passages at the edges of repeated text remain, and they are
sorted in buckets of their own.  A bucket is one range of hashes, so memory does
not depend on the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast.llm.exchange import PACKETS, answered, packets, parts, read_answers, sliced
from panelcast.llm.text import BYTE_CODES, SpanHasher, mix, text_bytes

_OPENING = 32
_REPEATED, _PUBLISH = 1, 2


class _Part:
    """Some texts' passages, in runs that share a cover suffix."""

    def __init__(self, texts: pa.Array, length: int):
        self.data, self.offsets = text_bytes(texts)
        self.length = length
        n = len(self.data) - length + 1
        self.starts = self.ends = self.cover = self.around = np.zeros(0, np.int64)
        if n <= 0:
            return
        hasher = SpanHasher(BYTE_CODES[self.data])
        opening = hasher.windows(_OPENING)
        least = (opening & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(opening), dtype=np.uint64)
        width, places = 1, length - _OPENING + 1
        while 2 * width <= places:
            least = np.minimum(least[:-width], least[width:])
            width *= 2
        if width < places:
            least = np.minimum(least[: width - places], least[places - width :])
        cover = (least[:n] & np.uint64(0xFFFFFFFF)).astype(np.int64)
        whole = np.arange(n) + length <= np.repeat(self.offsets[1:], np.diff(self.offsets))[:n]
        first = whole.copy()
        first[1:] &= ~whole[:-1] | (cover[1:] != cover[:-1])
        last = whole.copy()
        last[:-1] &= ~whole[1:] | (cover[1:] != cover[:-1])
        self.starts, self.ends = np.flatnonzero(first), np.flatnonzero(last) + 1
        at = cover[self.starts]
        self.cover = opening[at]
        self.around = hasher(self.starts, self.ends + length - 1) ^ mix((at - self.starts).astype(np.uint64))

    def passages(self, runs: np.ndarray) -> np.ndarray:
        """Where the passages of the given runs start."""
        sizes = self.ends[runs] - self.starts[runs]
        shift = np.repeat(self.starts[runs] - np.concatenate([[0], np.cumsum(sizes)[:-1]]), sizes)
        return np.arange(len(shift)) + shift

    def hashes(self, at: np.ndarray) -> np.ndarray:
        """Hashes of the passages at the given places; the running sums behind them are made anew, since they take eight times the text."""
        return SpanHasher(BYTE_CODES[self.data])(at, at + self.length) if len(at) else np.zeros(0, np.uint64)


def _groups(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A sorting order by the keys, and which sorted rows begin a new combination of them."""
    order = np.lexsort(keys[::-1]) if len(keys) > 1 else np.argsort(keys[0], kind="stable")
    new = np.zeros(len(order), bool)
    new[:1] = True
    for k in keys:
        new[1:] |= k[order][1:] != k[order][:-1]
    return order, new


def _rank_cover(cover: np.ndarray, extra: np.ndarray) -> np.ndarray:
    """For each slice's surroundings of a cover suffix: whether they repeat, and whether their passages must be sorted."""
    around, counts = extra["around"], extra["n"]
    order, new = _groups(cover, around)
    group = np.cumsum(new) - 1
    firsts = np.flatnonzero(new)
    repeated = np.add.reduceat(counts[order].astype(np.int64), firsts) > 1
    suffix = cover[order][firsts]
    same = np.zeros(len(suffix) + 1, bool)
    same[1:-1] = suffix[1:] == suffix[:-1]
    contested = same[1:] | same[:-1]
    out = np.zeros(len(cover), np.uint8)
    out[order] = _REPEATED * repeated[group] + _PUBLISH * (contested[group] & new)
    return out


def _repeats(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    order, new = _groups(keys)
    out = np.zeros(len(keys), np.uint8)
    out[order] = (np.add.reduceat(counts[order].astype(np.int64), np.flatnonzero(new)) > 1)[np.cumsum(new) - 1]
    return out


_AROUND = np.dtype([("around", "<u8"), ("n", "u1")])


class _Slice:
    """A slice's cover suffixes, each different surroundings once and in sorted order."""

    def __init__(self, table: pa.Table, length: int):
        self.parts = [_Part(p, length) for p in parts(table, max_bytes=1 << 18)]
        cover = np.concatenate([np.zeros(0, np.uint64), *(p.cover.astype(np.uint64) for p in self.parts)])
        around = np.concatenate([np.zeros(0, np.uint64), *(p.around.astype(np.uint64) for p in self.parts)])
        order, new = _groups(cover, around)
        self.first = order[new]
        self.cover, self.around = cover[self.first], around[self.first]
        self.place = np.empty(len(order), np.int64)
        self.place[order] = np.cumsum(new) - 1

    def packets(self, number: int, bits: int) -> pa.Table:
        extra = np.empty(len(self.cover), _AROUND)
        extra["around"], extra["n"] = self.around, np.minimum(2, np.bincount(self.place, minlength=len(self.cover)))
        return packets(number, self.cover, extra, bits)

    def by_part(self, flags: np.ndarray) -> Iterator[tuple[_Part, np.ndarray, np.ndarray]]:
        """Each part with its runs' flags, and its runs that publish their passages."""
        chosen = np.zeros(len(self.place), bool)
        chosen[self.first[(flags & _PUBLISH) > 0]] = True
        at = 0
        for p in self.parts:
            end = at + len(p.starts)
            yield p, flags[self.place[at:end]], np.flatnonzero(chosen[at:end])
            at = end


def repeated_bytes(documents: DataFrame, length: int = 200, keep: tuple[str, ...] = ("doc_id",), as_text: bool = False) -> DataFrame:
    """The columns in ``keep``, sizes, the maximal removed ranges of bytes, and the text that is left.

    A byte goes if some ``length``-byte string that covers it starts anywhere else,
    in the same text or another.  Strings never cross texts; they are judged on the
    input, so all copies of a passage go.  Null texts count as empty.
    ``kept`` holds bytes, since a cut may fall inside a character; with ``as_text``
    it is text without the characters that a cut leaves incomplete.
    """
    rows, bits = sliced(documents.select(*dict.fromkeys(["doc_id", "text", *keep])))
    by_slice = rows.groupBy("slice")

    def ask_cover(table: pa.Table) -> pa.Table:
        return _Slice(table, length).packets(table.column("slice")[0].as_py(), bits)

    ranks = answered(by_slice.applyInArrow(ask_cover, PACKETS), 0, _AROUND, _rank_cover)

    def ask_passages(table: pa.Table, answers: pa.Table) -> pa.Table:
        flags = read_answers(answers, 0, "u1")
        if not len(flags):
            return PACKETS_EMPTY
        keys = [p.hashes(p.passages(runs)) for p, _, runs in _Slice(table, length).by_part(flags)]
        found, counts = np.unique(np.concatenate(keys), return_counts=True)
        return packets(table.column("slice")[0].as_py(), found, np.minimum(counts, 2).astype(np.uint8), bits)

    passages = answered(by_slice.cogroup(ranks.groupBy("slice")).applyInArrow(ask_passages, PACKETS), 1, "u1", _repeats)

    span = T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())])
    schema = T.StructType(
        [*(rows.schema[c] for c in keep), T.StructField("n_bytes", T.LongType()), T.StructField("n_removed", T.LongType()),
         T.StructField("removed", T.ArrayType(span)), T.StructField("kept", T.StringType() if as_text else T.BinaryType())]
    )

    def cut(table: pa.Table, answers: pa.Table) -> pa.Table:
        flags, again = read_answers(answers, 0, "u1"), read_answers(answers, 1, "u1")
        own = _Slice(table, length)
        work = [(p, own_flags, runs, p.passages(runs)) for p, own_flags, runs in own.by_part(flags)]
        hashes = [p.hashes(at) for p, _, _, at in work]
        place = np.unique(np.concatenate(hashes), return_inverse=True)[1] if hashes else np.zeros(0, np.int64)
        sizes, removed, spans, kept = [], [], [], []
        seen = 0
        for p, own_flags, _, at in work:
            doubled = at[again[place[seen : seen + len(at)]] > 0]
            seen += len(at)
            change = np.zeros(len(p.data) + 1, np.int32)
            whole = (own_flags & _REPEATED) > 0
            np.add.at(change, p.starts[whole], 1)
            np.subtract.at(change, p.ends[whole] + length - 1, 1)
            np.add.at(change, doubled, 1)
            np.subtract.at(change, doubled + length, 1)
            gone = np.cumsum(change)[:-1] > 0
            for a, b in zip(p.offsets[:-1].tolist(), p.offsets[1:].tolist()):
                out = gone[a:b]
                edges = np.flatnonzero(np.diff(np.concatenate([[False], out, [False]]).view(np.int8)))
                sizes.append(b - a)
                removed.append(int(out.sum()))
                spans.append([{"start": s, "end": e} for s, e in edges.reshape(-1, 2).tolist()])
                left = p.data[a:b][~out].tobytes()
                kept.append(left.decode(errors="ignore") if as_text else left)
        arrow = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        return pa.table(
            [*(table.column(c) for c in keep), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()), pa.array(spans, arrow), pa.array(kept, pa.string() if as_text else pa.binary())],
            names=schema.names,
        )

    answers = ranks.unionByName(passages)
    return by_slice.cogroup(answers.groupBy("slice")).applyInArrow(cut, schema)


PACKETS_EMPTY = packets(0, np.zeros(0, np.uint64), np.zeros(0, np.uint8), 0)


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What removing every repeated 200-byte passage takes from each document, and a digest of what is left."""
    found = repeated_bytes(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return found.select("doc_id", "n_bytes", "n_removed", F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
