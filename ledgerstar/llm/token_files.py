"""Token ids in compact binary files with an index.

A file holds documents in order as one long run of ids, cut into blocks of a
fixed size.  A block is transposed: all first bytes (or bits) of its ids, then
all second ones, and so on.  Such planes are far more regular than the ids, and
each is compressed by zstandard.  The index at the end of the file has every
block's planes and every document's length, so any part can be read alone.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.taskcontext import TaskContext

from ledgerstar.llm.shared import open_folder, stored
from ledgerstar.llm.tokens import ID_BYTES, TextEncoder

MAGIC = b"IDPLANE1"
BLOCK_IDS = 1 << 16


def to_planes(ids: np.ndarray, bits: bool) -> np.ndarray:
    """The planes of a block of unsigned 32-bit ids, one per row: 4 of bytes or 32 of bits."""
    split = ids.astype("<u4").view(np.uint8).reshape(-1, ID_BYTES)
    if bits:
        split = np.unpackbits(split, axis=1, bitorder="little")
        return np.packbits(split.T, axis=1)
    return np.ascontiguousarray(split.T)


def from_planes(planes: np.ndarray, count: int, bits: bool) -> np.ndarray:
    """The ``count`` ids that ``to_planes`` took apart."""
    if bits:
        split = np.unpackbits(planes, axis=1, count=count).T
        planes = np.packbits(split, axis=1, bitorder="little").T
    return np.ascontiguousarray(planes.T).view("<u4").reshape(-1)


class TokenFileWriter:
    """Writes documents' ids to one file; ``close`` adds the index."""

    def __init__(self, address: str, bits: bool = False, block_ids: int = BLOCK_IDS):
        files, path = open_folder(address)
        files.create_dir(path.rpartition("/")[0], recursive=True)
        self._out = files.open_output_stream(path, compression=None)
        self._out.write(MAGIC)
        self._bits, self._block_ids, self._at = bits, block_ids, len(MAGIC)
        self._pending, self._pending_bytes = [], 0
        self._blocks, self._keys, self._lengths = [], [], []
        self._compress = zstandard.ZstdCompressor(level=3).compress
        self.tokens = 0

    def add(self, key: int | None, ids: bytes) -> None:
        self._keys.append(key)
        self._lengths.append(len(ids) // ID_BYTES)
        self.tokens += self._lengths[-1]
        self._pending.append(ids)
        self._pending_bytes += len(ids)
        if self._pending_bytes >= self._block_ids * ID_BYTES:
            self._flush(whole_blocks=True)

    def _flush(self, whole_blocks: bool) -> None:
        ids = np.frombuffer(b"".join(self._pending), dtype="<u4")
        stop = len(ids) // self._block_ids * self._block_ids if whole_blocks else len(ids)
        for start in range(0, stop, self._block_ids):
            block = ids[start:min(start + self._block_ids, stop)]
            planes = [self._compress(plane.tobytes()) for plane in to_planes(block, self._bits)]
            self._blocks.append([self._at, len(block), [len(plane) for plane in planes]])
            self._out.write(b"".join(planes))
            self._at += sum(map(len, planes))
        self._pending, self._pending_bytes = [ids[stop:].tobytes()], (len(ids) - stop) * ID_BYTES

    def close(self) -> None:
        self._flush(whole_blocks=False)
        index = self._compress(json.dumps({"bits": self._bits, "blocks": self._blocks, "keys": self._keys,
                                           "lengths": self._lengths}).encode())
        self._out.write(index + len(index).to_bytes(8, "little"))
        self._out.close()


def read_token_file(address: str) -> Iterator[tuple[int | None, int, bytes]]:
    """(key, ids before it in the file, ids) of each document, block by block."""
    files, path = open_folder(address)
    expand = zstandard.ZstdDecompressor().decompress
    with files.open_input_file(path) as file:
        size = file.size()
        file.seek(size - 8)
        length = int.from_bytes(file.read(8), "little")
        file.seek(size - 8 - length)
        index = json.loads(expand(file.read(length)))
        blocks, ready, held, start = iter(index["blocks"]), b"", 0, 0
        for key, count in zip(index["keys"], index["lengths"]):
            need, parts = count * ID_BYTES, []
            while need > len(ready) - held:
                parts.append(ready[held:])
                need -= len(ready) - held
                offset, ids, sizes = next(blocks)
                file.seek(offset)
                planes = [np.frombuffer(expand(file.read(n)), np.uint8) for n in sizes]
                ready, held = from_planes(np.stack(planes), ids, index["bits"]).tobytes(), 0
            parts.append(ready[held:held + need])
            held += need
            yield key, start, b"".join(parts)
            start += count


def write_token_files(docs: DataFrame, tokenizer_file: str, folder: str, end_id: int,
                      bits: bool = False) -> DataFrame:
    """Encode ``docs`` (doc_id, text) and write their ids in ascending doc_id order.

    Each document ends with ``end_id``; null and empty texts are that id alone.
    Null ids come first, rows that share an id in order of their text's hash.
    Returns (path, start) per file, ``start`` being the ids in all files before
    it.  File names are new for every attempt, so a task that runs again leaves
    no trace in the result.
    """
    end = np.array([end_id], dtype="<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, writer = TextEncoder(tokenizer_file), None
        address = f"{folder}/{uuid.uuid4().hex}.ids"
        for batch in batches:
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                writer = writer or TokenFileWriter(address, bits)
                writer.add(key, encoder.encode(text.as_py()) + end)
        if writer:
            writer.close()
            yield pa.RecordBatch.from_arrays(
                [pa.array([TaskContext.get().partitionId()], pa.int32()), pa.array([address]),
                 pa.array([writer.tokens], pa.int64())], names=["part", "path", "tokens"])

    ordered = (docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("tie"))
               .repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie")
               .select("doc_id", "text"))
    written = stored(ordered.mapInArrow(run, "part int, path string, tokens long"), "token-files")
    # One row per file, so the running sum is small.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return written.select("path", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("start"))


def read_token_files(files: DataFrame) -> DataFrame:
    """(doc_id, start, token_ids) of every document in ``files`` (path, start)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, base in zip(*(column.to_pylist() for column in batch.columns)):
                rows, size = [], 0
                for key, start, ids in read_token_file(path):
                    rows.append((key, base + start, ids))
                    size += len(ids)
                    if size > 8 << 20:
                        yield id_batch(rows)
                        rows, size = [], 0
                yield id_batch(rows)

    def id_batch(rows: list[tuple]) -> pa.RecordBatch:
        columns = zip(*rows) if rows else [()] * 3
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in
                                           zip(columns, (pa.int64(), pa.int64(), pa.binary()))],
                                          names=["doc_id", "start", "token_ids"])

    count = max(files.count(), 1)
    return (files.select("path", "start").repartitionByRange(count, "start")
            .mapInArrow(run, "doc_id long, start long, token_ids binary"))
