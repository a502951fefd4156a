"""Near-duplicates by SimHash fingerprints, found with a vantage-point tree.

The tree has one level for each group of four bits.  A level's vantage point is
a fixed pattern of those bits, and a fingerprint goes to the branch given by its
Hamming distance to it.  By the triangle inequality two fingerprints whose
branches lie d apart differ in at least d bits of that level; the levels share
no bits, so these bounds add up over the path.  Fingerprints within r bits of
each other therefore have paths at most r steps apart, and they meet in a leaf
if each also visits the leaves within r/2 steps, rounded up, of its own.  Exact
distances are then taken inside the leaves alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast.llm.components import connected_components, saved
from panelcast.llm.text import map_text

_LEVELS, _BITS = 16, 4
_PATTERN = np.uint64(0x9E3779B97F4A7C15)


def _fingerprint(text: str | None, shingle: int, seed: int) -> int:
    words = text.encode().lower().split() if text else []
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    if len(words) > shingle:
        starts, ends = starts[: len(words) - shingle + 1], ends[shingle - 1 :]
    else:
        starts, ends = starts[:1], ends[-1:]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[s:e], seed) for s, e in zip(starts.tolist(), ends.tolist())), np.uint64, len(starts))
    set_bits = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 4096):
        set_bits += np.unpackbits(hashes[at : at + 4096].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * set_bits > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprints(df: DataFrame, text: str = "text", keep: list[str] | None = None, shingle: int = 3, seed: int = 42) -> DataFrame:
    """Add ``fingerprint``, the 64-bit SimHash of the text's word shingles, repeats included.

    Words are runs of bytes other than ASCII white space, with A-Z in lower case.
    A text of fewer words than a shingle is one shingle; one without words has
    fingerprint 0.
    """
    return map_text(
        df, text, [T.StructField("fingerprint", T.LongType())],
        lambda texts: [[_fingerprint(t, shingle, seed) for t in texts.to_pylist()]], keep,
    )


def _steps(radius: int) -> np.ndarray:
    """Every change of path of at most ``radius`` steps, as a difference of leaf numbers."""
    base = _BITS + 1 + 2 * radius
    units = [sign * base**level for level in range(_LEVELS) for sign in (1, -1)]
    found = {0}
    for _ in range(radius):
        found |= {x + u for x in found for u in units}
    return np.array(sorted(found), np.int64)


def _leaves(fingerprint: np.ndarray, radius: int) -> np.ndarray:
    away = fingerprint.view(np.uint64) ^ _PATTERN
    leaf = np.zeros(len(fingerprint), np.int64)
    for level in range(_LEVELS):
        distance = np.bitwise_count((away >> np.uint64(level * _BITS)) & np.uint64((1 << _BITS) - 1))
        leaf = leaf * (_BITS + 1 + 2 * radius) + distance + radius
    return leaf


def _links_in_leaf(ids: np.ndarray, prints: np.ndarray, most: int) -> list[tuple[int, int]]:
    """A star from each local component's first row to its others: links enough to join them, never all pairs."""
    left = np.arange(len(ids))
    links = []
    while len(left) > 1:
        root, left = left[0], left[1:]
        queue = [root]
        while queue and len(left):
            at = queue.pop()
            near = np.bitwise_count(prints[left] ^ prints[at]) <= most
            if near.any():
                found = left[near]
                left = left[~near]
                queue += found.tolist()
                links += [(int(ids[x]), int(ids[root])) for x in found]
    return links


def near_links(prints: DataFrame, most_bits: int = 2) -> DataFrame:
    """Links ``(a, b)`` that join all rows of ``(id, fingerprint)`` within ``most_bits`` of each other.

    Fingerprints must be distinct.  Rows that are close are always in one
    connected component of the links, directly or through others.
    """
    radius = (most_bits + 1) // 2
    steps = _steps(radius)
    visits = T.StructType([T.StructField(c, T.LongType()) for c in ("leaf", "id", "fingerprint")])
    edges = T.StructType([T.StructField(c, T.LongType()) for c in ("a", "b")])

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = [batch.column(i).to_numpy(zero_copy_only=False) for i in range(2)]
            for at in range(0, batch.num_rows, 2048):
                ids, values = (x[at : at + 2048] for x in own)
                leaves = (_leaves(values, radius)[:, None] + steps[None, :]).ravel()
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (leaves, np.repeat(ids, len(steps)), np.repeat(values, len(steps)))], names=visits.names)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = [np.zeros(0, np.int64)] * 3
        for batch in _then_none(batches):
            if batch is None:
                leaf, ids, values = rest
                whole = len(leaf)
            else:
                leaf, ids, values = (np.concatenate([r, batch.column(i).to_numpy(zero_copy_only=False)]) for i, r in enumerate(rest))
                whole = int(np.searchsorted(leaf, leaf[-1])) if len(leaf) else 0
            rest = [x[whole:] for x in (leaf, ids, values)]
            leaf, ids, values = leaf[:whole], ids[:whole], values[:whole].view(np.uint64)
            firsts = np.flatnonzero(np.concatenate([[True], leaf[1:] != leaf[:-1]])) if whole else np.zeros(0, np.int64)
            sizes = np.diff(np.append(firsts, whole))
            links: list[tuple[int, int]] = []
            for first, size in zip(firsts[sizes > 1].tolist(), sizes[sizes > 1].tolist()):
                links += _links_in_leaf(ids[first : first + size], values[first : first + size], most_bits)
            if links:
                a, b = np.array(links, np.int64).T
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=edges.names)

    shards = prints.select("id", "fingerprint").mapInArrow(visit, visits)
    return shards.repartition("leaf").sortWithinPartitions("leaf").mapInArrow(compare, edges).distinct()


def _then_none(items: Iterator) -> Iterator:
    yield from items
    yield None


def near_duplicates(df: DataFrame, text: str = "text", shingle: int = 3, most_bits: int = 2) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every row; the component is named by its smallest doc_id.

    Rows with equal fingerprints are one node, so thousands of copies cost no
    more than one text.  Rows without a doc_id join no component of their own:
    their component is that of the other rows with their fingerprint, or null.
    """
    rows = saved(fingerprints(df.select("doc_id", text), text, ["doc_id"], shingle))
    nodes = saved(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("id")))
    links = connected_components(near_links(nodes.where("id IS NOT NULL"), most_bits))
    named = nodes.join(links, nodes["id"] == links["a"], "left").select("fingerprint", F.coalesce("b", "id").alias("component_id"))
    return rows.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def simhash_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's fingerprint in hexadecimal and the component of texts near it."""
    found = near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
