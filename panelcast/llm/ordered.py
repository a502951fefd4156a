"""Work through the rows of each group in order, however large a group is.

Rows are sorted into ranges, and a group may span many of them.  What a range
must know of the rows before it is one small value, the sum of its group's
earlier rows, so all ranges are worked on at the same time.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from panelcast.llm.components import saved

RANGE = "_range"
Sum = tuple[int, ...]


def in_ranges(df: DataFrame, group: str, *order: str) -> DataFrame:
    """The rows sorted by ``group`` and ``order``, with the number of their range, written to the checkpoint folder.

    Equal rows are told apart by a number, so that even they can be split over ranges.
    """
    keys = [group, *order, "_tie"]
    rows = df.withColumn("_tie", F.monotonically_increasing_id()).repartitionByRange(*keys).sortWithinPartitions(*keys)
    return saved(rows.drop("_tie").withColumn(RANGE, F.spark_partition_id()))


def sums_before(rows: DataFrame, group: str, columns: list[str], measure: Callable[[pa.RecordBatch], Sum], add: Callable[[Sum, Sum], Sum], zero: Sum) -> dict[int, tuple[int | None, Sum]]:
    """For each range of :func:`in_ranges`, the group that its start may continue, and the sum of that group's earlier rows.

    ``measure`` sums up consecutive rows of one group, ``add`` joins two such
    sums.  One small row for each range reaches the driver.
    """
    schema = "number int, first bigint, last bigint, sum array<bigint>"

    def ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = first = last = None
        held = zero
        for batch in batches:
            if not batch.num_rows:
                continue
            ids = batch.column(group).to_numpy()
            if first is None:
                number, first = batch.column(RANGE)[0].as_py(), int(ids[0])
            new = measure(batch.slice(int(np.searchsorted(ids, ids[-1]))))
            held = add(held, new) if ids[-1] == last else new
            last = int(ids[-1])
        if first is not None:
            yield pa.RecordBatch.from_pylist(
                [{"number": number, "first": first, "last": last, "sum": list(held)}],
                pa.schema([("number", pa.int32()), ("first", pa.int64()), ("last", pa.int64()), ("sum", pa.list_(pa.int64()))]),
            )

    found = {}
    group_before, held = None, zero
    for r in sorted(rows.select(group, RANGE, *columns).mapInArrow(ends, schema).collect()):
        found[r["number"]] = (group_before, held)
        goes_on = r["first"] == r["last"] == group_before
        group_before, held = r["last"], add(held, tuple(r["sum"])) if goes_on else tuple(r["sum"])
    return found


def digests_in_order(df: DataFrame, group: list[str], order: list[str], texts: list[str], between: str = "") -> DataFrame:
    """For each group, its number of rows, and the code points and SHA-256 of each of ``texts`` joined in order by ``between``.

    Rows stream through the hashes, so a group's texts are never held together.
    A null text counts as empty.
    """
    columns = [T.StructField("n_rows", T.LongType())]
    for t in texts:
        columns += [T.StructField(f"{t}_chars", T.LongType()), T.StructField(f"{t}_sha256", T.StringType())]
    schema = T.StructType([df.schema[c] for c in group] + columns)
    arrow = to_arrow_schema(schema)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, rows, sizes, hashes = None, 0, [], []

        def row() -> dict:
            values = [rows, *(x for size, h in zip(sizes, hashes) for x in (size, h.hexdigest()))]
            return dict(zip(arrow.names, [*key, *values]))

        for batch in batches:
            done = []
            keys = zip(*(batch.column(c).to_pylist() for c in group))
            for now, *parts in zip(keys, *(batch.column(t).to_pylist() for t in texts)):
                if now != key:
                    if key is not None:
                        done.append(row())
                    key, rows, sizes, hashes = now, 0, [0] * len(texts), [hashlib.sha256() for _ in texts]
                rows += 1
                for k, part in enumerate(parts):
                    part = (between if rows > 1 else "") + (part or "")
                    if part:
                        sizes[k] += len(part)
                        hashes[k].update(part.encode())
            yield pa.RecordBatch.from_pylist(done, arrow)
        if key is not None:
            yield pa.RecordBatch.from_pylist([row()], arrow)

    return df.select(*group, *order, *texts).repartition(*group).sortWithinPartitions(*group, *order).mapInArrow(digest, schema)
