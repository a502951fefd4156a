"""The prefix trie of conversations that share their first turns.

A fork starts with the first turns of another conversation and goes on with its
own.  Every sequence of turns has a fingerprint, a sum in which a turn's hash is
weighted by its position; the fingerprint of a joined sequence follows from those
of its parts.  So forks are compared without writing out their texts, and sums
over subtrees are taken from running sums along each conversation.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from panelcast.llm.components import saved
from panelcast.llm.ordered import RANGE, digests_in_order, in_ranges, sums_before

# The weight of a turn at position k is _BASE**k modulo 2**64.
_BASE = 0x9E3779B97F4A7C1B
_INVERSE = pow(_BASE, -1, 1 << 64)
_KEY = ["depth", "f1", "f2"]
_EMPTY = "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"  # SHA-256 of nothing

_TURN = "conv_id bigint, position bigint, h1 bigint, h2 bigint, f1 bigint, f2 bigint, n_bytes bigint, total bigint"
_MEMBER = "conv_id bigint, depth bigint, f1 bigint, f2 bigint, p1 bigint, p2 bigint, h1 bigint, h2 bigint, n_bytes bigint, before bigint, last boolean"


def _weights(exponents: np.ndarray) -> np.ndarray:
    """_BASE to each power, negative ones included, modulo 2**64."""
    out = np.ones(len(exponents), np.uint64)
    rest = np.abs(exponents)
    square = np.where(exponents < 0, np.uint64(_INVERSE), np.uint64(_BASE))
    while rest.any():
        out = np.where(rest & 1, out * square, out)
        rest >>= 1
        square = square * square
    return out


def _signed(x: int) -> int:
    return (x + (1 << 63)) % (1 << 64) - (1 << 63)


def _add(a: tuple[int, ...], b: tuple[int, ...]) -> tuple[int, ...]:
    """Length, fingerprints and bytes of two sequences in a row."""
    weight = pow(_BASE, a[0], 1 << 64)
    return (a[0] + b[0], _signed(a[1] + weight * b[1]), _signed(a[2] + weight * b[2]), a[3] + b[3])


def _columns(batch: pa.RecordBatch, *names: str) -> list[np.ndarray]:
    return [batch.column(n).to_numpy(zero_copy_only=False) for n in names]


def _running(ids: np.ndarray, hashes: list[np.ndarray], n_bytes: np.ndarray, own: int | None, held: tuple[int, ...]) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
    """Positions, fingerprints and bytes up to each row; rows of conversation ``own`` go on from ``held``."""
    first = np.searchsorted(ids, ids)
    goes_on = (ids == own) if own is not None else np.zeros(len(ids), bool)
    position = np.arange(1, len(ids) + 1) - first + np.where(goes_on, held[0], 0)
    weight = _weights(position)

    def since_start(values: np.ndarray, start: int) -> np.ndarray:
        sums = np.concatenate([np.zeros(1, values.dtype), np.cumsum(values)])
        return sums[1:] - sums[first] + np.where(goes_on, np.array(start, np.int64).view(values.dtype), np.zeros(1, values.dtype))

    prints = [since_start(h.view(np.uint64) * weight, s) for h, s in zip(hashes, held[1:3])]
    return position, prints, since_start(n_bytes, held[3])


def _fingerprinted(turns: DataFrame) -> DataFrame:
    """Each turn's position, hashes and size, with the fingerprint and bytes of its conversation up to it."""
    rows = in_ranges(turns, "conv_id", "turn", "h1", "h2")
    columns = ["h1", "h2", "n_bytes"]

    def measure(batch: pa.RecordBatch) -> tuple[int, ...]:
        ids, h1, h2, n_bytes = _columns(batch, "conv_id", *columns)
        position, (f1, f2), total = _running(ids, [h1, h2], n_bytes, None, (0, 0, 0, 0))
        return int(position[-1]), int(f1.view(np.int64)[-1]), int(f2.view(np.int64)[-1]), int(total[-1])

    before = sums_before(rows, "conv_id", columns, measure, _add, (0, 0, 0, 0))
    schema = to_arrow_schema(StructType.fromDDL(_TURN))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = None
        for batch in batches:
            if not batch.num_rows:
                continue
            state = state or before[batch.column(RANGE)[0].as_py()]
            ids, h1, h2, n_bytes = _columns(batch, "conv_id", *columns)
            position, prints, total = _running(ids, [h1, h2], n_bytes, *state)
            f1, f2 = (f.view(np.int64) for f in prints)
            state = int(ids[-1]), (int(position[-1]), int(f1[-1]), int(f2[-1]), int(total[-1]))
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (ids, position, h1, h2, f1, f2, n_bytes, total)], schema=schema)

    return saved(rows.mapInArrow(run, _TURN))


def _look_up(rows: DataFrame, table: DataFrame, keys: list[str], partners: Column) -> DataFrame:
    """Join ``table``, unique in ``keys``, to the rows; ``partners`` says how many rows each of its rows will meet.

    The fewer than 1,000 keys that hold over a thousandth of all meetings are
    broadcast, so no task gets all rows of a common key.
    """
    counted = saved(table.withColumn("_partners", partners))
    share = (counted.agg(F.sum("_partners")).first()[0] or 0) / 1000
    common = counted.where(F.col("_partners") > share).drop("_partners")
    rare = counted.where(F.col("_partners") <= share).drop("_partners")
    others = rows.join(F.broadcast(common.select(keys)), keys, "left_anti")
    return rows.join(F.broadcast(common), keys).unionByName(others.join(rare, keys))


def _joined(conversations: DataFrame, turns: DataFrame) -> DataFrame:
    """The members' own turns behind their heads, fingerprinted from the two parts alone."""
    schema = to_arrow_schema(StructType.fromDDL(_MEMBER))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, position, n_bytes, total, n_own, cut, cut_total, head, head_total = _columns(
                batch, "conv_id", "position", "n_bytes", "total", "n_own", "head_turns", "cut_total", "head_depth", "head_total"
            )
            depth = head + position - cut
            shift, weight = _weights(head - cut), _weights(depth)
            prints, parents = [], []
            for k in "12":
                own, hashes, cut_print, head_print = (x.view(np.uint64) for x in _columns(batch, f"f{k}", f"h{k}", f"cut_f{k}", f"head_f{k}"))
                prints.append(head_print + shift * (own - cut_print))
                parents.append(prints[-1] - weight * hashes)
            h1, h2 = _columns(batch, "h1", "h2")
            before = head_total + total - cut_total - n_bytes
            columns = [ids, depth, *(x.view(np.int64) for x in prints + parents), h1, h2, n_bytes, before, position == n_own]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], schema=schema)

    own = conversations.where("n_own > head_turns")
    met = _look_up(turns, own, ["conv_id"], F.col("n_own"))
    return met.where("position > head_turns").mapInArrow(run, _MEMBER)


def _members(turns: DataFrame, forks: DataFrame) -> DataFrame:
    """One row for each conversation and depth, from the root at depth 0: what the rebuilt conversation is up to there."""
    lengths = turns.groupBy("conv_id").agg(F.max("position").alias("n_own"))
    forks = forks.select(F.col("conv_id").cast("long"), F.col("base_id").cast("long"), F.col("head_turns").cast("long")).where("conv_id IS NOT NULL")
    conversations = saved(lengths.join(forks, "conv_id", "full").fillna(0, ["n_own", "head_turns"]))
    longest = conversations.agg(F.max("head_turns")).first()[0] or 0
    openings = saved(turns.where(F.col("position") <= longest))

    bases = openings.withColumnRenamed("conv_id", "base_id")
    heads = saved(conversations.where("head_turns > 0").select("conv_id", "base_id", "head_turns").join(bases, "base_id").where("position <= head_turns"))
    ends = heads.groupBy("conv_id").agg(
        F.max("position").alias("head_depth"),
        *[F.max_by(c, "position").alias(f"head_{c}") for c in ("f1", "f2", "total")],
    )
    cuts = openings.select("conv_id", F.col("position").alias("head_turns"), *[F.col(c).alias(f"cut_{c}") for c in ("f1", "f2", "total")])
    known = conversations.join(ends, "conv_id", "left").join(cuts, ["conv_id", "head_turns"], "left")
    known = saved(known.drop("base_id").fillna(0))

    ended = known.select("conv_id", F.when(F.col("n_own") <= F.col("head_turns"), F.col("head_depth")).alias("end"))
    zero = F.lit(0).cast("long")
    roots = ended.select(
        "conv_id", *[zero.alias(c) for c in ("depth", "f1", "f2", "p1", "p2", "h1", "h2", "n_bytes", "before")], F.coalesce(F.col("end") == 0, F.lit(False)).alias("last")
    )
    previous = heads.select("conv_id", (F.col("position") + 1).alias("position"), F.col("f1").alias("p1"), F.col("f2").alias("p2"))
    shared = heads.join(previous, ["conv_id", "position"], "left").fillna(0, ["p1", "p2"]).join(ended, "conv_id").select(
        "conv_id", F.col("position").alias("depth"), "f1", "f2", "p1", "p2", "h1", "h2", "n_bytes",
        (F.col("total") - F.col("n_bytes")).alias("before"), F.coalesce(F.col("position") == F.col("end"), F.lit(False)).alias("last"),
    )
    return saved(roots.unionByName(shared).unionByName(_joined(known, turns)))


def _check_turns(turns: DataFrame, members: DataFrame) -> None:
    """Make sure that equal fingerprints stand for equal turns throughout.

    Stored turns with one hash must have one role and text, and the members of a
    prefix must refer to one turn behind one parent.
    """
    texts = turns.groupBy("h1", "h2", "role", "text").agg(F.lit(1).alias("one")).groupBy("h1", "h2").count().where("count > 1")
    if not texts.isEmpty() or not members.where("differs").isEmpty():
        raise RuntimeError("different turns have one fingerprint; build the trie again with another seed")


def prefix_trie(turns: DataFrame, forks: DataFrame, seed: int = 0) -> DataFrame:
    """One row for each distinct sequence of first turns, from the empty one at depth 0.

    ``turns`` has ``conv_id, turn, role, text``.  ``forks`` has at most one row
    ``conv_id, base_id, head_turns`` for a conversation: the first ``head_turns``
    turns of ``base_id``, or all if there are fewer, take the place of as many of
    its own.  A fork may lack turns of its own, and its base may be missing.

    A node is named by its smallest member ``conv_id`` and its ``depth``.
    ``saved_tokens`` sums, over the node's subtree, the bytes of the last turn for
    every member but one; ``ends_sha256`` is the digest of the comma-joined ids of
    the members that end there.  A missing turn number comes first, turns with
    equal numbers in a fixed order of their contents, and repeated rows are turns
    of their own.  A null role or text counts as empty; rows without a conv_id are
    left out.  Without conversations there is no node.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text"))
    stored = turns.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long"), "turn", role, text)
    stored = stored.withColumns({f"h{k}": F.xxhash64(F.lit(2 * seed + k), "role", "text") for k in (1, 2)}).withColumn("n_bytes", F.octet_length("text").cast("long"))
    members = _members(_fingerprinted(stored.drop("role", "text")), forks)

    same = [F.min(c) != F.max(c) for c in ("p1", "p2", "h1", "h2")]
    nodes = saved(
        members.groupBy(*_KEY).agg(
            F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.first("p1").alias("p1"), F.first("p2").alias("p2"),
            F.first("n_bytes").alias("n_bytes"), (same[0] | same[1] | same[2] | same[3]).alias("differs"),
        )
    )
    _check_turns(stored, nodes)

    below = nodes.where("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("p1").alias("f1"), F.col("p2").alias("f2")).agg(F.count("*").alias("n_children"))
    nodes = saved(nodes.join(below, _KEY, "left").fillna(0, ["n_children"]))

    # A conversation owns the nodes of which it is the smallest member, a path that ends where it does.
    # The bytes of its other nodes are those that its members share; a childless node belongs to one path.
    owned = nodes.groupBy("conv_id").agg(F.sum("n_bytes").alias("owned"), F.max((F.col("n_children") == 0).cast("long")).alias("leaf"))
    ends = members.where("last").select("conv_id", F.col("depth").alias("end"), (F.col("before") + F.col("n_bytes")).alias("bytes"))
    worth = ends.join(owned, "conv_id", "left").fillna(0, ["owned", "leaf"])
    worth = worth.select("conv_id", "end", (F.col("bytes") - F.col("owned")).alias("shared"), "leaf")
    sums = _look_up(members.select(*_KEY, "conv_id", "before"), worth, ["conv_id"], F.col("end") + 1).groupBy(*_KEY).agg(
        F.sum("leaf").alias("n_leaves"), F.sum(F.greatest(F.lit(0), F.col("shared") - F.col("before"))).alias("saved_tokens")
    )

    parents = nodes.where("n_children > 0").select((F.col("depth") + 1).alias("depth"), F.col("f1").alias("p1"), F.col("f2").alias("p2"), F.col("conv_id").alias("parent_conv_id"), "n_children")
    children = nodes.where("depth > 0").select(*_KEY, "p1", "p2")
    named = _look_up(children, parents, ["depth", "p1", "p2"], F.col("n_children")).select(*_KEY, "parent_conv_id")

    # Ids are joined in blocks of neighbours first, so that a node where very many conversations end has few rows.
    blocks = members.where("last").groupBy(*_KEY, F.shiftright("conv_id", 14).alias("block")).agg(F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    digests = digests_in_order(blocks, _KEY, ["block"], ["ids"], ",").select(*_KEY, "ids_sha256")

    return nodes.join(sums, _KEY).join(named, _KEY, "left").join(digests, _KEY, "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", F.coalesce("ids_sha256", F.lit(_EMPTY)).alias("ends_sha256")
    )
