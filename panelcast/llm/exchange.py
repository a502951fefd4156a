"""Bulk questions about hashed keys, asked by slices of a corpus.

Documents are dealt into slices of a few megabytes.  A slice sends the sorted
keys that it holds, packed into one binary value for each key range; all packets
of a range meet in one task, which answers every slice in the order of its keys.
Shuffling packets instead of rows costs a few bytes for each key, and a key that
every document holds costs one entry for each slice.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast.llm.text import slices

PACKETS = T.StructType(
    [T.StructField("range", T.LongType()), T.StructField("slice", T.LongType()), T.StructField("keys", T.BinaryType()), T.StructField("extra", T.BinaryType())]
)
ANSWERS = T.StructType(
    [T.StructField("slice", T.LongType()), T.StructField("topic", T.IntegerType()), T.StructField("range", T.LongType()), T.StructField("answer", T.BinaryType())]
)


def sliced(df: DataFrame, text: str = "text", slice_bytes: int = 6 << 20) -> tuple[DataFrame, int]:
    """The rows with the number of their slice, and the bits that tell as many key ranges apart."""
    size = df.agg(F.sum(F.octet_length(text))).first()[0] or 0
    count = max(1, -(-size // slice_bytes))
    return df.withColumn("slice", F.pmod(F.xxhash64("doc_id", F.lit("slice")), F.lit(count))), max(0, (count - 1).bit_length())


def parts(table: pa.Table, text: str = "text", max_bytes: int = 1 << 20) -> Iterator[pa.Array]:
    """A slice's texts in ranges of about ``max_bytes``."""
    for batch in table.select([text]).combine_chunks().to_batches():
        for part in slices(batch, text, max_bytes):
            yield part.column(0)


def pack(values: np.ndarray) -> bytes:
    """All first bytes, then all second bytes, and so on: sorted keys and small counts then compress well in a shuffle."""
    return np.ascontiguousarray(values).view(np.uint8).reshape(len(values), -1).T.tobytes()


def unpack(packed: bytes, kind: str | np.dtype) -> np.ndarray:
    """The values that :func:`pack` made into bytes."""
    kind = np.dtype(kind)
    return np.ascontiguousarray(np.frombuffer(packed, np.uint8).reshape(kind.itemsize, -1).T).reshape(-1).view(kind)


def packets(number: int, keys: np.ndarray, extra: np.ndarray, bits: int) -> pa.Table:
    """Sorted keys and what goes with each, cut into one packet for every key range that has any."""
    edges = np.searchsorted(keys, np.arange(1 << bits, dtype=np.uint64) << np.uint64(64 - bits)) if bits else np.zeros(1, np.int64)
    edges = np.append(edges, len(keys)).tolist()
    full = [(k, a, b) for k, (a, b) in enumerate(zip(edges, edges[1:])) if b > a]
    columns = [[k for k, _, _ in full], [number] * len(full), [pack(keys[a:b]) for _, a, b in full], [pack(extra[a:b]) for _, a, b in full]]
    return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.binary(), pa.binary()))], names=PACKETS.names)


def answered(sent: DataFrame, topic: int, extra_type: str | np.dtype, decide: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> DataFrame:
    """Answer all packets; ``decide`` gets a range's keys and extras from all slices and gives one answer for each.

    Slices come in the order of their numbers, so a repeated task decides alike.
    """

    def meet(table: pa.Table) -> pa.Table:
        table = table.sort_by("slice")
        raw = [x.as_py() for x in table.column("keys")]
        keys = np.concatenate([unpack(x, np.uint64) for x in raw])
        extra = np.concatenate([unpack(x.as_py(), extra_type) for x in table.column("extra")])
        result = decide(keys, extra)
        edges = np.cumsum([0] + [len(x) // 8 for x in raw]).tolist()
        out = [pack(result[a:b]) for a, b in zip(edges, edges[1:])]
        return pa.table(
            [table.column("slice").combine_chunks(), pa.array([topic] * len(out), pa.int32()), table.column("range").combine_chunks(), pa.array(out, pa.binary())],
            names=ANSWERS.names,
        )

    return sent.groupBy("range").applyInArrow(meet, ANSWERS)


def read_answers(table: pa.Table, topic: int, kind: str) -> np.ndarray:
    """A slice's answers on one topic, in the order of its sorted keys."""
    rows = sorted((r["range"], r["answer"]) for r in table.to_pylist() if r["topic"] == topic)
    return np.concatenate([np.zeros(0, kind), *(unpack(x, kind) for _, x in rows)])
