"""Trip files inside ZIP archives and gzipped files, read where they lie.

Each member or file is inflated by one task as a stream of blocks, so neither an archive
nor a member is ever held whole. Paths may be local or in any store that ``pyarrow`` opens.
"""

from __future__ import annotations

import datetime as dt
import gzip
import io
import zipfile
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velocast.schemas import ARCHIVE_MEMBERS, TRIP_CSV_LINES

BLOCK_BYTES = 4 << 20
# Members or files are dealt to so many tasks at most.
MOST_TASKS = 10_000

LINE_TYPES = pa.schema([("source_path", pa.string()), ("member_name", pa.string()), ("line_no", pa.int64()), ("line", pa.string())])


def list_files(spark: SparkSession, folder: str, pattern: str = "*") -> DataFrame:
    """``path`` and ``length`` of the files in a folder and its subfolders whose names match; nothing is read."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", pattern)
    return files.load(folder).select("path", "length")


class _StoredFile(io.RawIOBase):
    """A file of a ``pyarrow`` store as the ZIP reader expects it: a bad position is an ``OSError``."""

    def __init__(self, path: str):
        store, place = fs.FileSystem.from_uri(path)
        self.file = store.open_input_file(place)

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        return self.file.readinto(buffer)

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        try:
            return self.file.seek(offset, whence)
        except pa.ArrowInvalid as err:
            raise OSError(str(err)) from err

    def tell(self) -> int:
        return self.file.tell()

    def close(self) -> None:
        self.file.close()
        super().close()


def _open(path: str) -> io.BufferedReader:
    return io.BufferedReader(_StoredFile(path), 1 << 20)


def _dealt(df: DataFrame) -> DataFrame:
    """One task for each row, as far as there are tasks."""
    return df.repartition(max(1, min(MOST_TASKS, df.count())))


def list_archive_members(spark: SparkSession, folder: str) -> DataFrame:
    """The members of every ``.zip`` file in a folder (suffix in any case), from the archives' own listings.

    An archive that is empty, or isn't a ZIP file, has one row without a member.
    """

    def members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for path in batch.column("path").to_pylist():
                try:
                    with _open(path) as file, zipfile.ZipFile(file) as archive:
                        found = [i for i in archive.infolist() if not i.is_dir()]
                except zipfile.BadZipFile:
                    found = []
                stamp = lambda i: dt.datetime(*i.date_time, tzinfo=dt.timezone.utc)
                rows += [(path, i.filename, i.compress_size, i.file_size, stamp(i)) for i in found] or [(path, None, None, None, None)]
            types = (pa.string(), pa.string(), pa.int64(), pa.int64(), pa.timestamp("us", "UTC"))
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names=ARCHIVE_MEMBERS.fieldNames())

    return _dealt(list_files(spark, folder, "*.[zZ][iI][pP]").select("path")).mapInArrow(members, ARCHIVE_MEMBERS)


def _numbered_lines(stream: io.BufferedIOBase, path: str, member: str | None) -> Iterator[pa.RecordBatch]:
    """The lines of a stream; only a line feed ends one, and bytes that aren't UTF-8 are dropped."""

    def lines(block: bytes) -> pa.RecordBatch:
        texts = block.decode("utf-8", "ignore").split("\n")
        n = len(texts)
        columns = [[path] * n, [member] * n, range(number, number + n), texts]
        return pa.record_batch([pa.array(c, t) for c, t in zip(columns, LINE_TYPES.types, strict=True)], schema=LINE_TYPES)

    number, started = 1, []
    while block := stream.read(BLOCK_BYTES):
        whole, end, rest = block.rpartition(b"\n")
        if end:
            batch = lines(b"".join([*started, whole]))
            yield batch
            number, started = number + batch.num_rows, []
        started.append(rest)
    if any(started):
        yield lines(b"".join(started))


def _streamed(rows: DataFrame, opened: Callable) -> DataFrame:
    """The lines of what ``opened`` gives for each row of (path, member)."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, member in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                with _open(path) as file, opened(file, member) as stream:
                    yield from _numbered_lines(stream, path, member)

    return _dealt(rows).mapInArrow(read, TRIP_CSV_LINES)


def read_archive_lines(members: DataFrame) -> DataFrame:
    """The lines of archive members (``archive_path``, ``member_name``), numbered from 1 in each.

    Store the result if it is read more than once: every use inflates the members again.
    """
    chosen = members.filter(F.col("member_name").isNotNull()).select("archive_path", "member_name").distinct()
    return _streamed(chosen, lambda file, member: zipfile.ZipFile(file).open(member))


def read_gzip_lines(files: DataFrame) -> DataFrame:
    """The lines of gzipped files (``path``), whatever their suffix."""
    return _streamed(files.select("path", F.lit(None).cast("string")), lambda file, _: gzip.open(file))
