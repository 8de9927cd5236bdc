"""Packing tokenised documents into training sequences of limited size.

Every sequence has three capacities: tokens, documents, and attention cost
(the sum of squared lengths, as attention inside a document is quadratic).
Pieces go from the longest to the shortest into the open sequence that suits
them best as a vector, and only where all three capacities hold.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerstar.llm.tokens import ID_BYTES, TextEncoder

GROUP_TEXT_BYTES = 32 << 20
GROUP_DOCUMENTS = 8192
WEIGHTS = (1.0, 0.02, 0.02)


def best_fit(lengths: np.ndarray, max_tokens: int, max_documents: int, max_attention: int,
             rule: str = "norm") -> tuple[np.ndarray, np.ndarray]:
    """The sequence and the offset of each piece, pieces given from long to short.

    Among the sequences with room in every capacity, ``norm`` takes the one
    left with the smallest weighted residual, ``dot`` the one whose free
    capacity points most in the piece's direction.  A piece whose attention
    cost is over the limit takes a sequence of its own.
    """
    weights = np.array(WEIGHTS)[:, None]
    limits = np.array([max_tokens, max_documents, max_attention], dtype=np.float64)[:, None]
    free = np.empty((3, len(lengths)))
    numbers = np.empty(len(lengths), dtype=np.int64)
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    used = np.zeros(len(lengths), dtype=np.int64)
    shortest, opened, live = int(lengths.min(initial=max_tokens)), 0, 0
    for i, length in enumerate(lengths.tolist()):
        need = np.array([[length], [1.0], [min(float(length) * length, max_attention)]])
        room = free[:, :live]
        fits = np.flatnonzero((room >= need).all(axis=0)) if live else ()
        if len(fits):
            rest = room[:, fits]
            if rule == "norm":
                score = (weights * ((rest - need) / limits) ** 2).sum(0)
            else:
                score = -(weights * (rest / limits) * (need / limits)).sum(0)
            at = int(fits[score.argmin()])
        else:
            at, live = live, live + 1
            free[:, at], numbers[at] = limits[:, 0], opened
            opened += 1
        free[:, at] -= need[:, 0]
        number = numbers[at]
        sequence[i], offset[i] = number, used[number]
        used[number] += length
        if free[0, at] < shortest or free[1, at] < 1:
            live -= 1
            free[:, at], numbers[at] = free[:, live], numbers[live]
    return sequence, offset


def _pieces(docs: DataFrame, tokenizer_file: str, max_tokens: int, end_id: int) -> DataFrame:
    end = np.array([end_id], dtype="<u4").tobytes()
    step = max_tokens * ID_BYTES

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(tokenizer_file)
        for batch in batches:
            rows, size = [], 0
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encoder.encode(text.as_py()) + end
                rows += [(key, i, ids[at:at + step]) for i, at in enumerate(range(0, len(ids), step))]
                size += len(ids)
                if size > 16 << 20:
                    yield _piece_batch(rows)
                    rows, size = [], 0
            yield _piece_batch(rows)

    return (docs.select(F.col("doc_id").cast("long"), "text")
            .mapInArrow(run, "doc_id long, piece int, token_ids binary"))


def _piece_batch(rows: list[tuple]) -> pa.RecordBatch:
    keys, pieces, ids = zip(*rows) if rows else ((), (), ())
    return pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(pieces, pa.int32()),
                                       pa.array(ids, pa.binary())], names=["doc_id", "piece", "token_ids"])


def pack_sequences(docs: DataFrame, tokenizer_file: str, max_tokens: int = 2048,
                   max_documents: int | None = None, max_attention: int | None = None,
                   end_id: int = 0, rule: str = "norm") -> DataFrame:
    """Pack all of ``docs`` (doc_id, text) into as few sequences as possible.

    A document is its token ids and ``end_id``; a null or empty text is just
    that id.  Only documents over ``max_tokens`` are cut, into full pieces and
    a rest.  Returns a row per piece: doc_id, piece, start (tokens of the
    document before it), length, token_ids (little-endian unsigned 32-bit),
    sequence_id and offset in the sequence.  Without limits of their own,
    documents and attention cost are bounded by the tokens alone.  A piece over
    the attention limit has a sequence of its own.  Repeated rows are packed as
    often as they occur.

    Pieces are dealt by hash into groups of a bounded size, each packed in one
    task; a group wastes at most about one sequence over packing them together.
    """
    max_documents = max_documents or max_tokens
    max_attention = max_attention or max_tokens ** 2
    size = docs.agg(F.count("*").alias("n"), F.sum(F.octet_length("text")).alias("bytes")).first()
    groups = max(ceil(size["n"] / GROUP_DOCUMENTS), ceil((size["bytes"] or 0) / GROUP_TEXT_BYTES), 1)

    def place(pieces: pd.DataFrame) -> pd.DataFrame:
        pieces = pieces.assign(length=pieces["token_ids"].map(len) // ID_BYTES)
        pieces = pieces.sort_values(["length", "doc_id", "piece", "token_ids"],
                                    ascending=[False, True, True, True], ignore_index=True)
        sequence, offset = best_fit(pieces["length"].to_numpy(), max_tokens, max_documents,
                                    max_attention, rule)
        return pieces.assign(start=pieces["piece"].astype("int64") * max_tokens, offset=offset,
                             sequence_id=pieces["pack_group"].astype("int64") * (1 << 32) + sequence)

    dealt = _pieces(docs, tokenizer_file, max_tokens, end_id).withColumn(
        "pack_group", F.pmod(F.xxhash64("doc_id", "piece", F.crc32("token_ids")), F.lit(groups)).cast("int"))
    # Each group is a partition of its own; hashing would put several into one task.
    placed = dealt.repartitionById(groups, "pack_group").groupBy("pack_group").applyInPandas(
        lambda pieces: place(pieces)[["doc_id", "piece", "start", "length", "token_ids", "sequence_id",
                                      "offset"]],
        "doc_id long, piece int, start long, length long, token_ids binary, sequence_id long, offset long")
    return placed
