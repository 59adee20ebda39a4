"""Token ids in binary files with as few bits per id as the vocabulary needs.

A file holds the ids of many documents in a row, packed in blocks, and ends with an index:

    blocks     BLOCK ids each (the last may have fewer), ``bits`` bits per id, lowest bit
               first, each block padded to whole bytes
    index      Arrow stream with one row per document: doc_id, end (ids up to its end)
    offsets    where each block and the index begin, as 64-bit integers
    tail       bits, number of blocks (32-bit integers), the letters PKID

All ids are equally wide, so numpy unpacks a block at once, and any range of ids is read
through the offsets without the rest of the file.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netkeep.llm.words import WordIds, WordSplitter
from netkeep.sources.storage import new_version, shared_root, stored

BLOCK = 1 << 16
_TAIL = struct.Struct("<II4s")
_MARK = b"PKID"
_TEXTS_AT_ONCE = 256


def id_bits(vocabulary_size: int) -> int:
    """The fewest bits that tell all ids below vocabulary_size apart."""
    return max(1, (vocabulary_size - 1).bit_length())


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Ids below 2**bits, lowest bit first, padded to whole bytes."""
    if bits in (8, 16, 32):
        return ids.astype(f"<u{bits // 8}").tobytes()
    spread = np.unpackbits(ids.astype("<u4").view(np.uint8).reshape(-1, 4), axis=1, bitorder="little")
    return np.packbits(spread[:, :bits], bitorder="little").tobytes()


def unpack(data: bytes, bits: int, count: int) -> np.ndarray:
    """The first count ids (uint32) of packed data."""
    if bits in (8, 16, 32):
        return np.frombuffer(data, f"<u{bits // 8}", count).astype(np.uint32)
    spread = np.zeros((count, 32), np.uint8)
    spread[:, :bits] = np.unpackbits(np.frombuffer(data, np.uint8), count=count * bits, bitorder="little").reshape(count, bits)
    return np.packbits(spread, axis=1, bitorder="little").view("<u4").ravel().astype(np.uint32)


class PackedWriter:
    """Writes one file; ids leave memory block by block."""

    def __init__(self, stream: pa.NativeFile, bits: int, id_type: pa.DataType):
        self.stream, self.bits, self.id_type = stream, bits, id_type
        self.doc_ids: list = []
        self.ends: list[int] = []
        self.offsets: list[int] = []
        self.total = self._waiting = 0
        self._ids: list[np.ndarray] = []

    def add(self, doc_id, ids: np.ndarray) -> None:
        self.total += len(ids)
        self.doc_ids.append(doc_id)
        self.ends.append(self.total)
        self._ids.append(ids)
        self._waiting += len(ids)
        if self._waiting >= 16 * BLOCK:
            self._write_blocks(self._waiting - self._waiting % BLOCK)

    def _write_blocks(self, count: int) -> None:
        ids = np.concatenate([*self._ids, np.empty(0, np.int32)])
        for at in range(0, count, BLOCK):
            self.offsets.append(self.stream.tell())
            self.stream.write(pack(ids[at : min(at + BLOCK, count)], self.bits))
        self._ids, self._waiting = [ids[count:]], len(ids) - count

    def close(self) -> None:
        self._write_blocks(self._waiting)
        self.offsets.append(self.stream.tell())
        index = pa.record_batch([pa.array(self.doc_ids, self.id_type), pa.array(self.ends, pa.int64())], ["doc_id", "end"])
        with pa.ipc.new_stream(self.stream, index.schema) as out:
            out.write_batch(index)
        self.offsets.append(self.stream.tell())
        self.stream.write(np.array(self.offsets, "<i8").tobytes())
        self.stream.write(_TAIL.pack(self.bits, len(self.offsets) - 2, _MARK))
        self.stream.close()


class PackedFile:
    """Random access to the ids of one file."""

    def __init__(self, stream: pa.NativeFile):
        self.stream, size = stream, stream.size()
        self.bits, blocks, mark = _TAIL.unpack(self._at(size - _TAIL.size, _TAIL.size))
        if mark != _MARK:
            raise ValueError("not a file of packed ids")
        length = 8 * (blocks + 2)
        self.offsets = np.frombuffer(self._at(size - _TAIL.size - length, length), "<i8")
        index = pa.ipc.open_stream(self._at(self.offsets[-2], self.offsets[-1] - self.offsets[-2])).read_all()
        self.doc_ids = index["doc_id"]
        self.ends = index["end"].to_numpy()

    def _at(self, start: int, length: int) -> bytes:
        self.stream.seek(int(start))
        return self.stream.read(int(length))

    def ids(self, start: int, end: int) -> np.ndarray:
        """The ids from start (inclusive) to end (exclusive) of the whole file."""
        if start >= end:
            return np.empty(0, np.uint32)
        first, last = start // BLOCK, (end - 1) // BLOCK
        data = self._at(self.offsets[first], self.offsets[last + 1] - self.offsets[first])
        # Full blocks need no padding: BLOCK ids fill whole bytes at every width.
        return unpack(data, self.bits, end - first * BLOCK)[start - first * BLOCK :]


def write_packed(docs: DataFrame, vocabulary: str, end_id: int, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Encodes all texts, appends end_id to each, and writes packed files in ascending doc_id order.

    Returns the written files in order: part, path, documents, ids and start (ids in the
    files before). Null doc_ids come first; equal ones are ordered by their text's hash. Null
    texts are empty. Files go to a new folder below the shared root, which pyarrow must be
    able to write; a repeated task writes a new file and only one of them is listed.
    """
    root = f"{shared_root(docs.sparkSession)}/packed_ids/{new_version()}"

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordIds(WordSplitter(vocabulary))
        bits = id_bits(max(words.splitter.tokenizer.get_vocab_size(), end_id + 1))
        writer, path = None, f"{root}/{uuid.uuid4().hex}.ids"
        for batch in batches:
            if writer is None:
                store, folder = fs.FileSystem.from_uri(root)
                store.create_dir(folder)
                writer = PackedWriter(store.open_output_stream(f"{folder}/{path.rsplit('/', 1)[1]}"), bits, batch.schema.field("doc_id").type)
            for at in range(0, len(batch), _TEXTS_AT_ONCE):
                part = batch.slice(at, _TEXTS_AT_ONCE)
                for key, ids in zip(part["doc_id"].to_pylist(), words.of(part["text"].to_pylist())):
                    writer.add(key, np.append(ids, np.int32(end_id)))
        if writer is not None:
            writer.close()
            row = {"part": TaskContext.get().partitionId(), "path": path, "documents": len(writer.ends), "ids": writer.total}
            yield pa.RecordBatch.from_pylist([row])

    ordered = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), F.xxhash64(text).alias("tie"))
    ordered = ordered.repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie")
    files = stored(ordered.mapInArrow(write, "part long, path string, documents long, ids long"), "packed_files")
    # One row per written file, so a single ordered window is small.
    before = "sum(ids) over (order by part rows between unbounded preceding and 1 preceding)"
    return files.withColumn("start", F.coalesce(F.expr(before), F.lit(0)))


def read_packed(files: DataFrame, id_type: str = "long", ids_at_once: int = 1 << 20) -> DataFrame:
    """(doc_id, start, ids) of every document in the files that write_packed listed.

    ids is binary: little-endian unsigned 32-bit integers, as numpy.frombuffer(ids, "<u4") reads them.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                store, path = fs.FileSystem.from_uri(row["path"])
                with store.open_input_file(path) as stream:
                    packed = PackedFile(stream)
                    begins = np.concatenate([[0], packed.ends[:-1]])
                    at = 0
                    while at < len(begins):  # at least one document, and otherwise up to ids_at_once
                        to = max(at + 1, int(np.searchsorted(packed.ends, begins[at] + ids_at_once, "right")))
                        ids = packed.ids(begins[at], packed.ends[to - 1])
                        ends = (np.append(begins[at:to], packed.ends[to - 1]) - begins[at]) * 4
                        yield pa.record_batch(
                            [packed.doc_ids[at:to].combine_chunks(), pa.array(begins[at:to] + row["start"]),
                             pa.BinaryArray.from_buffers(pa.binary(), to - at, [None, pa.py_buffer(ends.astype("<i4")), pa.py_buffer(ids.astype("<u4"))])],
                            ["doc_id", "start", "ids"],
                        )
                        at = to

    return files.repartition(max(1, files.count())).mapInArrow(read, f"doc_id {id_type}, start long, ids binary")
