"""Read ZIP archives on the executors. An archive table has a unique ``path`` and binary ``content``."""

from __future__ import annotations

import io
import lzma
import struct
import sys
import zipfile
import zlib
from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from linkwalk.operators.skew import ensure_min_partitions
from linkwalk.sources.gml import OK, GmlCollection, validate_gml

#: Suffixes of the members that contain an archive's description and graph.
TEXT_SUFFIXES = (".txt", ".gml")

_BATCH_BYTES = 1 << 20
_Reader = Callable[[zipfile.ZipFile | None], Iterable[tuple]]
# Exceptions the standard library raises for corrupt, encrypted or unsupported ZIP data and invalid UTF-8.
_CORRUPT_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)


def archive_files(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively load the ``.zip`` files under ``folder`` as an archive table."""
    files_df = spark.read.load(
        folder, "binaryFile", pathGlobFilter="*.zip", recursiveFileLookup=True
    )
    return files_df.select("path", "content")


def read_zip_members(
    archives: DataFrame, suffixes: Sequence[str] = TEXT_SUFFIXES
) -> DataFrame:
    """Return ``path``, ``member``, ``n_bytes`` and ``text`` for each member matching ``suffixes``.

    ``text`` is null if the member is corrupt or not UTF-8. For duplicate member names, the last
    entry is kept. Unreadable archives produce no rows; use ``find_unreadable_archives`` to list them.
    """
    member_suffixes = tuple(suffixes)

    def read_members(archive: zipfile.ZipFile | None) -> Iterator[tuple]:
        entries_by_name = (
            {entry.filename: entry for entry in archive.infolist()} if archive else {}
        )
        for name, entry in entries_by_name.items():
            if name.endswith(member_suffixes):
                yield name, min(entry.file_size, 2**63 - 1), _read_member_text(
                    archive, entry
                )

    return _flat_map_archives(
        ensure_min_partitions(archives),
        read_members,
        "member string, n_bytes bigint, text string",
    )


def find_unreadable_archives(archives: DataFrame) -> DataFrame:
    """Return ``path`` and ``reason`` for archives whose content is missing or not a valid ZIP file."""
    return _flat_map_archives(
        archives, lambda archive: [] if archive else [("bad_zip",)], "reason string"
    )


def read_archived_graphs(archives: DataFrame) -> GmlCollection:
    """Parse the graph in each archive's single ``.gml`` member, skipping its one-line header.

    An archive's status is the first match among ``bad_zip``, ``not_one_gml``, ``bad_member``
    (corrupt or not UTF-8) and ``bad_gml``, or ``ok`` if none applies.
    """
    texts = _flat_map_archives(
        ensure_min_partitions(archives),
        _read_single_gml_member,
        "damage string, text string",
    )
    documents = validate_gml(texts, skip_lines=1)
    status = F.coalesce(
        "damage", F.when(F.col("status") == OK, OK).otherwise("bad_gml")
    )
    return GmlCollection(documents.withColumn("status", status).drop("damage"), "path")


def _flat_map_archives(
    archives: DataFrame, reader: _Reader, columns_ddl: str
) -> DataFrame:
    """Apply ``reader`` to each archive and prepend the archive's ``path`` to every output row."""
    schema = StructType([archives.schema["path"], *StructType.fromDDL(columns_ddl)])
    arrow_schema = to_arrow_schema(schema)
    contents = archives.select("path", "content")
    return contents.mapInArrow(
        lambda batches: unzip_batches(batches, reader, arrow_schema), schema
    )


def unzip_batches(
    batches: Iterable[pa.RecordBatch],
    reader: _Reader,
    schema: pa.Schema,
    max_bytes: int = _BATCH_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Yield a batch whenever the decoded rows reach ``max_bytes``, regardless of compression ratio."""
    rows, n_bytes = [], 0
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"], strict=True):
            for row in reader(_open(content.as_py())):
                rows.append((path.as_py(), *row))
                n_bytes += sum(map(sys.getsizeof, rows[-1]))
                if n_bytes >= max_bytes:
                    yield pa.record_batch(list(zip(*rows, strict=True)), schema=schema)
                    rows, n_bytes = [], 0
    if rows:
        yield pa.record_batch(list(zip(*rows, strict=True)), schema=schema)


def _open(content: bytes | None) -> zipfile.ZipFile | None:
    try:
        return zipfile.ZipFile(io.BytesIO(content or b""))
    except _CORRUPT_ARCHIVE_ERRORS:
        return None


def _read_single_gml_member(archive: zipfile.ZipFile | None) -> list[tuple]:
    if archive is None:
        return [("bad_zip", None)]
    gml_entries = [
        entry for entry in archive.infolist() if entry.filename.endswith(".gml")
    ]
    if len(gml_entries) != 1:
        return [("not_one_gml", None)]
    text = _read_member_text(archive, gml_entries[0])
    return [("bad_member" if text is None else None, text)]


def _read_member_text(archive: zipfile.ZipFile, entry: zipfile.ZipInfo) -> str | None:
    try:
        return archive.read(entry).decode("utf-8")
    except _CORRUPT_ARCHIVE_ERRORS:
        return None
