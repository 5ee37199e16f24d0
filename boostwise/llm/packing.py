"""Best-fit packing of tokenised documents into training sequences of a fixed capacity.

Only the number of pieces of each length decides a packing, so the plan is made
from a histogram with at most ``capacity`` rows. Pieces above one third of the
capacity fit at most twice in a sequence and are paired greedily, the longest
first, each with the longest that still fits; shorter pieces then go, in
descending length, where they leave the smallest gap. The plan is then dealt
out to the pieces by their rank among pieces of their length, which needs no
order over all pieces and no group of a popular length in one task.
"""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from boostwise.llm.shared import Scratch, map_batches, read_table
from boostwise.llm.tokens import text_encoder, tokenizer_path

CAPACITY = 2048
END_OF_DOCUMENT = 0
PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, part int, nth bigint"


def cut_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = END_OF_DOCUMENT,
               with_ids: bool = False) -> DataFrame:
    """Tokenise ``docs`` (doc_id, text) and cut documents longer than ``capacity`` into pieces.

    A null or empty text is its end id alone. ``nth`` counts the earlier pieces
    of the same length in the same ``part``. ``with_ids`` adds the ids.
    """

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encode, end = text_encoder(tokenizer).encode, end_id.to_bytes(4, "little")
        part, seen = TaskContext.get().partitionId(), Counter()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                coded = encode(text.as_py()) + end
                for piece, at in enumerate(range(0, len(coded), 4 * capacity)):
                    ids = coded[at : at + 4 * capacity]
                    length = len(ids) // 4
                    row = (doc_id, piece, at // 4, length, zlib.crc32(ids), part, seen[length])
                    rows.append(row + (np.frombuffer(ids, "<u4").astype(np.int32),) * with_ids)
                    seen[length] += 1
            if rows:
                types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.list_(pa.int32())]
                columns = [pa.array(values, kind) for values, kind in zip(zip(*rows), types)]
                yield pa.RecordBatch.from_arrays(columns, [str(n) for n in range(len(columns))])

    columns = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    return map_batches(columns, pieces, PIECE_SCHEMA + ", ids array<int>" * with_ids)


def plan_sequences(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[tuple[int, ...], int]]:
    """Fill sequences with pieces of the given lengths: (lengths in one sequence, number of such sequences)."""
    left = {length: n for length, n in counts.items() if n}
    gaps: dict[int, list[tuple[tuple[int, ...], int]]] = defaultdict(list)

    def close(items: tuple[int, ...], n: int) -> None:
        gaps[capacity - sum(items)].append((items, n))

    large = sorted((length for length in left if 3 * length > capacity), reverse=True)
    for length in large:
        while n := left[length]:
            partner = next((m for m in large if m <= min(length, capacity - length) and left[m] > (m == length)), None)
            if partner is None:
                close((length,), n)
                left[length] = 0
            else:
                pairs = n // 2 if partner == length else min(n, left[partner])
                close((length, partner), pairs)
                left[length] -= pairs
                left[partner] -= pairs
    for length in sorted((length for length in left if 3 * length <= capacity), reverse=True):
        n = left[length]
        while n:
            gap = next((g for g in range(length, capacity + 1) if gaps[g]), None)
            items, bins = gaps[gap].pop() if gap is not None else ((), n)
            # The smallest gap stays the smallest while it still takes this length.
            each = (capacity - sum(items)) // length
            filled = min(bins, n // each)
            if filled:
                close(items + (length,) * each, filled)
                n -= filled * each
            if filled < bins and 0 < n < each:
                close(items + (length,) * n, 1)
                n, filled = 0, filled + 1
            if filled < bins and items:
                close(items, bins - filled)
    return [group for groups in gaps.values() for group in groups]


def slots(plan: list[tuple[tuple[int, ...], int]]) -> np.ndarray:
    """Runs of places by length: columns length, first rank, first sequence, offset; sorted by length and rank."""
    taken, runs, sequence = Counter(), [], 0
    for items, n in plan:
        offset = 0
        for length in items:
            runs.append((length, taken[length], sequence, offset))
            taken[length] += n
            offset += length
        sequence += n
    return np.array(sorted(runs), np.int64).reshape(-1, 4)


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Give each piece its ``sequence_id`` and its ``offset`` there. ``pieces`` must be a written table."""
    tally = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    counts = {r["length"]: r["n"] for r in tally.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    runs = slots(plan_sequences(counts, capacity))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Lengths are at most the capacity, ranks are below 2^48.
        keys = (runs[:, 0] << 48) + runs[:, 1]
        for batch in batches:
            length, rank = batch.column("length").to_numpy(), batch.column("rank").to_numpy()
            run = runs[np.searchsorted(keys, (length << 48) + rank, side="right") - 1]
            kept = batch.select([c for c in batch.schema.names if c != "rank"])
            yield pa.RecordBatch.from_arrays(
                [*kept.columns, pa.array(run[:, 2] + rank - run[:, 1]), pa.array(run[:, 3])],
                [*kept.schema.names, "sequence_id", "offset"])

    earlier = F.sum("n").over(Window.partitionBy("length").orderBy("part")) - F.col("n")
    ranked = (pieces.join(tally.select("length", "part", earlier.alias("earlier")), ["length", "part"])
              .withColumn("rank", F.col("earlier") + F.col("nth")).drop("earlier", "nth", "part"))
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in ranked.schema if f.name != "rank"]
    return map_batches(ranked, place, ", ".join([*fields, "sequence_id bigint", "offset bigint"]))


def sequences(packed: DataFrame) -> DataFrame:
    """The token ids of each packed sequence, from pieces that carry their ids."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(F.flatten(F.transform(parts, lambda p: p["ids"])).alias("ids"))


def pack_documents(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Cut and pack documents: doc_id, piece, start, length, ids_crc32, sequence_id, offset; one row for each piece."""
    cut = cut_pieces(docs, tokenizer or tokenizer_path("word_bpe_49k.json"))
    packed = pack(Scratch(docs.sparkSession, "packing").save(cut, "pieces"))
    return packed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens."""
    return pack_documents(read_table(spark, folder, "documents"))
