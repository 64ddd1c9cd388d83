"""Token ids in seekable compressed files.

A file holds one independent Zstandard frame for each document, then a
skippable frame with the document ids, and at the end the seek table of the
public seekable format: compressed size, size and checksum (the low half of
XXH64) of every frame.  A reader finds a document's frame from these tables
and decompresses nothing else.  Any Zstandard tool reads the whole file.

Files are written by Spark tasks, one for each range of document ids, into a
folder that all executors reach.  Names are unique to the attempt, and only
files that the returned table names belong to the data set, so a repeated
task leaves at most a file that nobody reads.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierscope.llm.encoding import default_tokenizer, text_encoder
from tierscope.llm.tables import stored
from tierscope.session import work_folder

END_ID = 2
SKIPPABLE_IDS, SKIPPABLE_SEEK, SEEKABLE = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1
HAS_CHECKSUMS = 0x80
FOOTER = struct.Struct("<IBI")
ENTRY = np.dtype([("packed", "<u4"), ("size", "<u4"), ("checksum", "<u4")])
NO_ID = -(2**63)


def _file_system(path: str):
    """pyarrow's file system for a path or URI as Spark writes it."""
    from pyarrow import fs

    if path.startswith("file:"):
        return fs.LocalFileSystem(), "/" + path[5:].lstrip("/")
    if "://" in path:
        return fs.FileSystem.from_uri(path)
    return fs.LocalFileSystem(), path


def write_file(path: str, documents: Iterable[tuple[int | None, bytes]]) -> tuple[int, int]:
    """Write (id, data) pairs as one file; returns how many there were and their bytes."""
    system, name = _file_system(path)
    system.create_dir(name.rpartition("/")[0], recursive=True)
    packer, ids, entries = zstandard.ZstdCompressor(level=3), [], []
    with system.open_output_stream(name, compression=None) as out:
        for doc_id, data in documents:
            frame = packer.compress(data)
            out.write(frame)
            ids.append(NO_ID if doc_id is None or pd.isna(doc_id) else doc_id)
            entries.append((len(frame), len(data), xxhash.xxh64_intdigest(data) & 0xFFFFFFFF))
        id_bytes, table = np.array(ids, "<i8").tobytes(), np.array(entries, ENTRY).tobytes()
        out.write(struct.pack("<II", SKIPPABLE_IDS, len(id_bytes)) + id_bytes)
        out.write(struct.pack("<II", SKIPPABLE_SEEK, len(table) + FOOTER.size) + table)
        out.write(FOOTER.pack(len(entries), HAS_CHECKSUMS, SEEKABLE))
    return len(entries), sum(size for _, size, _ in entries)


def read_file(path: str, wanted: set[int] | None = None) -> Iterator[tuple[int | None, bytes]]:
    """(id, data) of all documents of a file, or of the ``wanted`` ids only, in file order."""
    system, name = _file_system(path)
    with system.open_input_file(name) as file:
        size = file.size()
        n, flags, magic = FOOTER.unpack(file.read_at(FOOTER.size, size - FOOTER.size))
        if magic != SEEKABLE or flags != HAS_CHECKSUMS:
            raise ValueError(f"{path} does not end in a seek table with checksums")
        table = size - FOOTER.size - n * ENTRY.itemsize
        entries = np.frombuffer(file.read_at(n * ENTRY.itemsize, table), ENTRY)
        ids = np.frombuffer(file.read_at(8 * n, table - 8 - 8 * n), "<i8").tolist()
        starts = np.concatenate([[0], np.cumsum(entries["packed"], dtype=np.int64)]).tolist()
        unpacker = zstandard.ZstdDecompressor()
        for i, (doc_id, entry) in enumerate(zip(ids, entries.tolist())):
            if wanted is None or doc_id in wanted:
                packed, length, checksum = entry
                data = unpacker.decompress(file.read_at(packed, starts[i]), max_output_size=length)
                if len(data) != length or xxhash.xxh64_intdigest(data) & 0xFFFFFFFF != checksum:
                    raise ValueError(f"frame {i} of {path} is damaged")
                yield (None if doc_id == NO_ID else doc_id), data


def write_tokens(docs: DataFrame, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Encode documents and write their ids to files in ascending order of ``doc_id``.

    Returns one row for each file: ``part`` (its place in the order), ``path``,
    ``n_docs`` and ``n_tokens``.  Null texts count as empty; every document
    ends in ``END_ID``.  Null ids come first.
    """
    tokenizer = tokenizer or default_tokenizer()

    def write(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, end = text_encoder(tokenizer), np.array([END_ID], "<u4").tobytes()

        def documents() -> Iterator[tuple[int | None, bytes]]:
            for frame in frames:
                for doc_id, text in zip(frame.doc_id, frame.text):
                    yield doc_id, encoder.encode(text) + end

        part = TaskContext.get().partitionId()
        path = f"{folder}/tokens-{part:06d}-{uuid.uuid4().hex[:12]}.zst"
        n_docs, n_bytes = write_file(path, documents())
        yield pd.DataFrame({"part": [part], "path": [path], "n_docs": [n_docs], "n_tokens": [n_bytes // 4]})

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    return stored(ordered.mapInPandas(write, "part INT, path STRING, n_docs BIGINT, n_tokens BIGINT"), "token-files")


def read_tokens(files: DataFrame) -> DataFrame:
    """Per document, from the files: ``start``, ``n_tokens`` and ``ids_crc32`` of its ids."""
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.select("path", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("start"))

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for path, start in zip(frame.path, frame.start):
                rows = []
                for doc_id, data in read_file(path):
                    rows.append((doc_id, start, len(data) // 4, zlib.crc32(data)))
                    start += len(data) // 4
                out = pd.DataFrame(rows, columns=["doc_id", "start", "n_tokens", "ids_crc32"])
                yield out.astype({"doc_id": "Int64"})

    return placed.repartition(max(1, files.count()), "path").mapInPandas(
        read, "doc_id BIGINT, start BIGINT, n_tokens BIGINT, ids_crc32 BIGINT")


def store_and_read_tokens(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Write all documents to a new folder of token files and describe them as read back."""
    return read_tokens(write_tokens(docs, work_folder(docs.sparkSession, "tokens"), tokenizer))
