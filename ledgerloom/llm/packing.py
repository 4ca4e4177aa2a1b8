"""Packing tokenised documents into training sequences of a fixed length.

Hierarchical residual packing: every task tokenises its documents and packs
them by best fit on its own. Sequences that are nearly full are final. The
underfull ones become items of a next round, in which fewer tasks pack what
several tasks left over, and so on up the tree.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.storage import saved
from ledgerloom.llm.word_ids import WordIds

PIECE = {"doc_id": pa.int64(), "piece": pa.int32(), "start": pa.int64(), "length": pa.int64(),
         "ids_crc32": pa.int64(), "offset": pa.int64()}
SEQUENCE_SCHEMA = ("open boolean, used long, pieces array<struct<doc_id: long, piece: int, start: long, "
                   "length: long, ids_crc32: long, offset: long{ids}>>")


@lru_cache(maxsize=2)
def _encoder(path: str) -> WordIds:
    return WordIds(path)


def best_fit(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """The bin number of each item: longest items first, each into the fullest bin that still holds it."""
    bins = np.empty(len(lengths), dtype=np.int64)
    by_space: list[list[int]] = [[] for _ in range(capacity + 1)]
    spaces, count = 0, 0  # bit s of spaces is set while some bin has s tokens of space left
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        fitting = spaces >> length
        if fitting:
            space = length + (fitting & -fitting).bit_length() - 1
            chosen = by_space[space].pop()
            if not by_space[space]:
                spaces ^= 1 << space
        else:
            space, chosen, count = capacity, count, count + 1
        bins[i] = chosen
        if left := space - length:
            by_space[left].append(chosen)
            spaces |= 1 << left
    return bins


def _packed(used: np.ndarray, pieces: pa.ListArray, capacity: int, slack: int) -> pa.RecordBatch:
    """Join items (lists of pieces with ``used`` tokens each) into bins; offsets count from each bin's start."""
    bins = best_fit(used, capacity)
    order = np.argsort(bins, kind="stable")
    pieces = pieces.take(pa.array(order))
    ends = np.cumsum(np.bincount(bins, weights=pieces.value_lengths().to_numpy()[np.argsort(order)]).astype(np.int64)
                     if len(bins) else np.zeros(0, np.int64))
    starts = np.concatenate([[0], ends])[:-1].astype(np.int64)
    flat = pieces.flatten()
    length = flat.field("length").to_numpy()
    before = np.cumsum(length) - length
    offset = before - np.repeat(before[starts], ends - starts) if len(starts) else before
    fields = [pa.array(offset) if f.name == "offset" else flat.field(f.name) for f in flat.type]
    total = np.bincount(bins, weights=used).astype(np.int64) if len(bins) else np.zeros(0, np.int64)
    lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]).astype(np.int32)),
                                     pa.StructArray.from_arrays(fields, fields=list(flat.type)))
    return pa.RecordBatch.from_arrays([pa.array(total < capacity - slack), pa.array(total), lists],
                                      ["open", "used", "pieces"])


def _in_slices(batch: pa.RecordBatch, rows: int = 5_000) -> Iterator[pa.RecordBatch]:
    for start in range(0, batch.num_rows, rows):
        yield batch.slice(start, rows)


def pack_documents(docs: DataFrame, tokenizer_file: str | None = None, max_tokens: int = 2048, end_id: int = 0,
                   slack: int = 8, keep_ids: bool = False, items_per_task: int = 100_000) -> DataFrame:
    """Pack every document of ``docs`` (doc_id, text) into sequences of at most ``max_tokens`` tokens.

    A document is its token ids followed by ``end_id``. Only a document longer
    than a sequence is cut, into full pieces and a last shorter one. Returns a
    row per piece: doc_id, piece, start (its document's ids before it), length,
    ids_crc32, sequence_id and offset (its place in the sequence), and with
    ``keep_ids`` the ids themselves.

    A null text counts as empty, so the document is the end id alone. Rows that
    repeat, and null ids, are packed like any other. An empty table gives an
    empty result. Other columns are ignored. ``slack`` is the number of unused
    tokens up to which a sequence is final before the last round.
    """
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    schema = SEQUENCE_SCHEMA.format(ids=", ids: array<int>" if keep_ids else "")
    end = int(end_id).to_bytes(4, "little")

    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, columns, ids = _encoder(path), {k: [] for k in PIECE}, []
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                part = batch.slice(at, 200)
                texts = [t or "" for t in part.column(1).to_pylist()]
                for doc_id, found in zip(part.column(0).to_pylist(), encoder.encode(texts)):
                    found += end
                    for k, start in enumerate(range(0, len(found), 4 * max_tokens)):
                        piece = found[start:start + 4 * max_tokens]
                        for name, value in zip(PIECE, (doc_id, k, start // 4, len(piece) // 4, zlib.crc32(piece), 0)):
                            columns[name].append(value)
                        if keep_ids:
                            ids.append(piece)
        arrays = {k: pa.array(v, PIECE[k]) for k, v in columns.items()}
        if keep_ids:
            ends = np.cumsum([0, *(len(x) // 4 for x in ids)]).astype(np.int32)
            arrays["ids"] = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(ids), "<i4")))
        pieces = pa.StructArray.from_arrays(list(arrays.values()), list(arrays))
        alone = pa.ListArray.from_arrays(pa.array(np.arange(len(pieces) + 1, dtype=np.int32)), pieces)
        yield from _in_slices(_packed(np.array(columns["length"], np.int64), alone, max_tokens, slack))

    def repack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if found := list(batches):
            table = pa.Table.from_batches(found).combine_chunks()
            pieces = table.column("pieces").combine_chunks()
            pieces = pieces.chunk(0) if isinstance(pieces, pa.ChunkedArray) else pieces
            yield from _in_slices(_packed(table.column("used").to_numpy(), pieces, max_tokens, slack))

    level = saved(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(tokenise, schema), "packing")
    full = level.where("not open")
    left, before = level.where("open"), None
    while (n := left.count()) and (before is None or n < 0.95 * before):
        tasks = -(-n // items_per_task)
        level = saved(left.repartition(tasks).mapInArrow(repack, schema), "packing")
        full, left, before = full.unionAll(level.where("not open")), level.where("open"), n
        if tasks == 1:
            break
    sequences = full.unionAll(left).select(F.monotonically_increasing_id().alias("sequence_id"), "pieces")
    return (sequences.select("sequence_id", F.inline("pieces"))
            .select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset",
                    *(["ids"] if keep_ids else [])))
