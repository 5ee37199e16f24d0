"""Token files: documents as word-aligned Simple-8b blocks of token ids, in ascending document order.

A block holds whole documents. Its ids are cut into frames of 256; each frame
starts on a word of its own, whose place the block lists, so that frames are
packed and unpacked side by side. A 64-bit word is a 4-bit selector and 60
bits of data: the selector says how many ids the word holds and how wide they
are. An id over 60 bits wide is an escape: a selector word, then the id itself.

Block layout, little-endian: format number, documents, ids, words (uint64
each); ids of each document (uint64); first word of each frame (uint64); words.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from boostwise.llm.shared import Scratch, map_batches, read_table
from boostwise.llm.tokens import text_encoder, tokenizer_path

FORMAT = 1
FRAME = 256
#: Ids in a word by selector; the width of each is 60 bits divided by their number. Selector 14 is the escape.
PER_WORD = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
ESCAPE = len(PER_WORD)
END_OF_DOCUMENT = 2
BLOCK_IDS = 1 << 18
BLOCK_SCHEMA = "part int, block int, doc_ids array<bigint>, n_ids bigint, data binary"


def pack_ids(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pack ids into 64-bit words; returns the words and the first word of each frame."""
    frames = -(-len(ids) // FRAME)
    if not frames:
        return np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    # The places past a frame's end count as zeros, which fit any width.
    values = np.zeros((frames, FRAME + 60), ids.dtype)
    whole = len(ids) // FRAME
    values[:whole, :FRAME] = ids[: whole * FRAME].reshape(whole, FRAME)
    values[whole:, : len(ids) - whole * FRAME] = ids[whole * FRAME :]
    # What fits n to a word also fits fewer, so the count of fits names the selector that packs most ids.
    choice = np.full((frames, FRAME), ESCAPE, np.uint8)
    largest, span = values, 1
    for count in PER_WORD[::-1].tolist():
        while span < count:
            step = min(span, count - span)
            largest = np.maximum(largest[:, :-step], largest[:, step:])
            span += step
        fits = largest[:, :FRAME] >> (60 // count) == 0 if 60 // count < 8 * ids.itemsize else np.ones_like(choice, bool)
        if not fits.any():
            break
        choice -= fits
    # All frames step from word to word together.
    advance = np.append(PER_WORD, 1)[choice].reshape(-1)
    at, end, begun = np.arange(frames) * FRAME, np.arange(1, frames + 1) * FRAME, []
    while len(at):
        begun.append(at)
        at = at + advance[at]
        at, end = at[at < end], end[at < end]
    at = np.sort(np.concatenate(begun))
    chosen = choice.reshape(-1)[at]
    place = np.arange(len(at)) + np.cumsum(chosen == ESCAPE) - (chosen == ESCAPE)
    words = np.zeros(len(at) + np.count_nonzero(chosen == ESCAPE), np.uint64)
    words[place] = chosen.astype(np.uint64) << np.uint64(60)
    frame, column = np.divmod(at, FRAME)
    for selector, count in enumerate(PER_WORD.tolist()):
        rows = np.flatnonzero(chosen == selector)
        for n in range(count):
            picked = values[frame[rows], column[rows] + n].astype(np.uint64)
            words[place[rows]] |= picked << np.uint64(n * (60 // count))
    rows = np.flatnonzero(chosen == ESCAPE)
    words[place[rows] + 1] = values[frame[rows], column[rows]]
    return words, place[np.flatnonzero(column == 0)].astype(np.uint64)


def unpack_ids(words: np.ndarray, starts: np.ndarray, n_ids: int) -> np.ndarray:
    """The ids that ``pack_ids`` packed."""
    frames = len(starts)
    if not frames:
        return np.zeros(0, np.uint64)
    selectors = (words >> np.uint64(60)).astype(np.int64)
    raw = np.zeros(len(words), bool)
    for at in np.flatnonzero(selectors == ESCAPE):
        # The word after an escape is an id, whatever its upper bits say.
        if not raw[at]:
            raw[at + 1] = True
    counts = np.append(PER_WORD, 0)[np.minimum(selectors, ESCAPE)]
    counts[raw] = 1
    before = np.cumsum(counts) - counts
    frame = np.searchsorted(starts, np.arange(len(words)), side="right") - 1
    place = before - before[starts.astype(np.int64)][frame]
    out = np.zeros((frames, FRAME + 60), np.uint64)
    out[frame[raw], place[raw]] = words[raw]
    for selector, count in enumerate(PER_WORD.tolist()):
        rows = np.flatnonzero((selectors == selector) & ~raw)
        width = 60 // count
        shifts = (np.arange(count) * width).astype(np.uint64)
        out[frame[rows, None], place[rows, None] + np.arange(count)] = (words[rows, None] >> shifts) & np.uint64((1 << width) - 1)
    return out[:, :FRAME].reshape(-1)[:n_ids]


def write_block(lengths: list[int], ids: np.ndarray) -> bytes:
    words, starts = pack_ids(ids)
    head = np.array([FORMAT, len(lengths), len(ids), len(words)], "<u8")
    return b"".join(x.astype("<u8").tobytes() for x in (head, np.array(lengths, "<u8"), starts, words))


def read_block(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Ids of each document's length, and all ids of the block in order."""
    stored = np.frombuffer(data, "<u8")
    version, documents, n_ids, n_words = stored[:4].tolist()
    if version != FORMAT:
        raise ValueError(f"token block of unknown format {version}")
    lengths, rest = stored[4 : 4 + documents], stored[4 + documents :]
    frames = -(-n_ids // FRAME)
    return lengths.astype(np.int64), unpack_ids(rest[frames : frames + n_words], rest[:frames], n_ids)


def encode_blocks(docs: DataFrame, tokenizer: str, end_id: int = END_OF_DOCUMENT) -> DataFrame:
    """Blocks of token ids of ``docs`` (doc_id, text), whole texts in ascending doc_id order.

    ``part`` and ``block`` order the blocks. A null or empty text is its end id
    alone. Rows that share a doc_id follow each other, ordered by text; rows
    without a doc_id come first.
    """

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encode, end = text_encoder(tokenizer).encode, end_id.to_bytes(4, "little")
        part, block = TaskContext.get().partitionId(), 0
        doc_ids: list[int | None] = []
        coded: list[bytes] = []
        size = 0

        def full() -> pa.RecordBatch:
            lengths = [len(c) // 4 for c in coded]
            data = write_block(lengths, np.frombuffer(b"".join(coded), "<u4"))
            return pa.RecordBatch.from_arrays(
                [pa.array([part], pa.int32()), pa.array([block], pa.int32()), pa.array([doc_ids], pa.list_(pa.int64())),
                 pa.array([sum(lengths)], pa.int64()), pa.array([data], pa.binary())],
                ["part", "block", "doc_ids", "n_ids", "data"])

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                doc_ids.append(doc_id)
                coded.append(encode(text.as_py()) + end)
                size += len(coded[-1]) // 4
                if size >= BLOCK_IDS:
                    yield full()
                    doc_ids, coded, size, block = [], [], 0, block + 1
        if doc_ids:
            yield full()

    columns = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    ordered = columns.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    return map_batches(ordered, blocks, BLOCK_SCHEMA)


def block_starts(blocks: DataFrame) -> DataFrame:
    """Number of ids in all blocks before each block.

    Parts are summed first, so that the one window over all rows sees one row
    for each written part, not one for each block.
    """
    parts = blocks.groupBy("part").agg(F.sum("n_ids").alias("n"))
    before = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("part_start"))
    inside = F.sum("n_ids").over(Window.partitionBy("part").orderBy("block")) - F.col("n_ids")
    sized = blocks.select("part", "block", inside.alias("inside"))
    return sized.join(before, "part").select("part", "block", (F.col("part_start") + F.col("inside")).alias("block_start"))


def decode_documents(blocks: DataFrame, with_ids: bool = True) -> DataFrame:
    """Documents of token blocks: doc_id, start, n_tokens, the crc32 of the ids as little-endian uint32, and the ids."""
    schema = "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint" + ", ids array<bigint>" * with_ids

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                lengths, ids = read_block(row["data"])
                stops = np.cumsum(lengths)
                packed = memoryview(ids.astype("<u4").tobytes())
                spans = list(zip((stops - lengths).tolist(), stops.tolist()))
                columns = [pa.array(row["doc_ids"], pa.int64()), pa.array(row["block_start"] + stops - lengths),
                           pa.array(lengths), pa.array([zlib.crc32(packed[4 * a : 4 * b]) for a, b in spans], pa.int64())]
                if with_ids:
                    columns.append(pa.ListArray.from_arrays(pa.array([0, *stops.tolist()], pa.int32()), ids.astype(np.int64)))
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "n_tokens", "ids_crc32", "ids"][: len(columns)])

    placed = blocks.join(block_starts(blocks.select("part", "block", "n_ids")), ["part", "block"])
    return map_batches(placed.select("doc_ids", "data", "block_start"), documents, schema)


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files and report each document's place, length and checksum as read back."""
    docs = read_table(spark, folder, "documents")
    written = Scratch(spark, "token-files").save(encode_blocks(docs, tokenizer_path("byte_bpe_50k.json")), "blocks")
    return decode_documents(written, with_ids=False)
