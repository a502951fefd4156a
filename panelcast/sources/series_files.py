"""A data source for indicator files: one CSV file for each series, processed or raw.

``spark.read.format("series_files")`` with the options ``processed`` and ``raw``, two
folders of files named ``<series_id>.csv``, gives the lines below the header of each
series' processed file if there is one, else of its raw file.  Folders may be on any file
system that Arrow knows by its address.  Reading needs
``spark.sql.python.filterPushdown.enabled``.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql.datasource import DataSource, DataSourceReader, EqualTo, Filter, In, InputPartition
from pyspark.sql.types import StructType

SCHEMA = "series_id string, folder string, line_no int, header string, line string"
ARROW_SCHEMA = pa.schema(
    [("series_id", pa.string()), ("folder", pa.string()), ("line_no", pa.int32()), ("header", pa.string()), ("line", pa.string())]
)
SUFFIX = ".csv"


@dataclass
class SeriesGroup(InputPartition):
    """Files that one task reads: ``(series_id, folder, file name)`` of each."""

    files: Sequence[tuple[str, str, str]]


class SeriesFilesReader(DataSourceReader):
    def __init__(self, options: dict[str, str]):
        self.folders = {name: options[name] for name in ("processed", "raw") if options.get(name)}
        if not self.folders:
            raise ValueError("series_files needs the option 'processed' or 'raw', a folder of CSV files")
        # Small files cost mostly their opening, so a task takes several.
        self.files_per_task = int(options.get("filesPerTask", "64"))
        self.wanted: set[str] | None = None

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        """Conditions on ``series_id`` choose the files; Spark applies all others."""
        for condition in filters:
            if isinstance(condition, (EqualTo, In)) and condition.attribute == ("series_id",):
                values = {condition.value} if isinstance(condition, EqualTo) else set(condition.value)
                self.wanted = values if self.wanted is None else self.wanted & values
            else:
                yield condition

    def partitions(self) -> list[SeriesGroup]:
        chosen: dict[str, tuple[str, str, str]] = {}
        for folder, address in self.folders.items():
            system, path = fs.FileSystem.from_uri(address)
            for found in system.get_file_info(fs.FileSelector(path, allow_not_found=True)):
                series = found.base_name.removesuffix(SUFFIX)
                if found.is_file and found.size and found.base_name.endswith(SUFFIX) and (self.wanted is None or series in self.wanted):
                    chosen.setdefault(series, (series, folder, found.path))
        files = [chosen[series] for series in sorted(chosen)]
        step = self.files_per_task
        return [SeriesGroup(files[at : at + step]) for at in range(0, len(files), step)] or [SeriesGroup([])]

    def read(self, partition: SeriesGroup) -> Iterator[pa.RecordBatch]:
        for series, folder, path in partition.files:
            system, _ = fs.FileSystem.from_uri(self.folders[folder])
            with system.open_input_stream(path) as file:
                lines = file.read().decode("utf-8-sig", errors="replace").split("\n")
            header, *rows = (line.removesuffix("\r") for line in lines)
            n = len(rows)
            yield pa.record_batch([[series] * n, [folder] * n, range(2, n + 2), [header] * n, rows], schema=ARROW_SCHEMA)


class SeriesFiles(DataSource):
    """Registered as ``series_files``; columns are the series, its folder, the line's number, the header and the line."""

    @classmethod
    def name(cls) -> str:
        return "series_files"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> SeriesFilesReader:
        return SeriesFilesReader(self.options)
