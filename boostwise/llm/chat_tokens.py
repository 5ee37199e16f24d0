"""Token-level assembly of chat transcripts with a loss mask.

Every turn is encoded on its own and set between reserved ids, so no text can
run into a mark. Strings in a text that look like marks are escaped first and
stand as they were after decoding. Positions and the mask follow from running
totals over a conversation; tokenising is never held up by a long one.
"""

from __future__ import annotations

import functools
import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from boostwise.llm.shared import Scratch, map_batches
from boostwise.llm.tokens import text_encoder, tokenizer_path

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
#: Strings with a meaning in common chat templates. Each is escaped by a mark after its first character.
CONTROL = (TURN, TEXT, END, "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "<|im_start|>", "<|im_end|>", "<|endoftext|>",
           "<|system|>", "<|user|>", "<|assistant|>", "<|begin_of_text|>", "<|eot_id|>")
ESCAPE = "\u2060"
#: A control string whose first character is followed by any number of escape marks; one more or less is the escape.
ESCAPED = re.compile("|".join(f"({re.escape(c[0])})({ESCAPE}*)(?={re.escape(c[1:])})" for c in CONTROL))


def escape(text: str) -> str:
    return ESCAPED.sub(lambda m: m[0] + ESCAPE, text)


def unescape(text: str) -> str:
    return ESCAPED.sub(lambda m: m[0][:-1] if m[0].endswith(ESCAPE) else m[0], text)


@functools.lru_cache(maxsize=2)
def decoder(path: str):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)


def assemble(turns: DataFrame, path: str | None = None) -> DataFrame:
    """Token segments of conversations, one row for each turn: conv_id, place, start, ids, loss_from, loss_to, formatted.

    A segment is a reserved id, the role, a reserved id, the text and a reserved
    id; the reserved ids follow the vocabulary. ``start`` counts the ids before
    it in the conversation, and ids from ``loss_from`` up to ``loss_to``, the
    text of an assistant turn, bear the loss. ``turns`` has conv_id, turn, role
    and text; equal turn numbers are ordered by role and text. A null role or
    text counts as empty.
    """
    path = path or tokenizer_path("byte_bpe_50k.json")

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, first = text_encoder(path).encode, decoder(path).get_vocab_size()
        mark = [(first + n).to_bytes(4, "little") for n in range(3)]
        for batch in batches:
            rows = []
            for role, text in zip(batch.column("role").to_pylist(), batch.column("text").to_pylist()):
                role_text, body = escape(role), escape(text)
                head, content = mark[0] + encode(role_text) + mark[1], encode(body)
                ids = memoryview(head + content + mark[2]).cast("I").tolist()
                learned = len(content) // 4 if role == "assistant" else 0
                rows.append((ids, len(ids), len(head) // 4, learned, TURN + role_text + TEXT + body + END))
            if rows:
                kinds = [pa.list_(pa.int32()), pa.int64(), pa.int64(), pa.int64(), pa.string()]
                keep = [batch.column(c) for c in ("conv_id", "turn", "role", "text")]
                yield pa.RecordBatch.from_arrays([*keep, *(pa.array(c, k) for c, k in zip(zip(*rows), kinds))],
                                                 ["conv_id", "turn", "role", "text", "ids", "n", "head", "learned", "formatted"])

    clean = turns.select(F.col("conv_id").cast("bigint").alias("conv_id"), F.col("turn").cast("bigint").alias("turn"),
                         F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    coded = map_batches(clean, segments, "conv_id bigint, turn bigint, role string, text string, ids array<int>, n bigint, "
                                         "head bigint, learned bigint, formatted string")
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    start = F.sum("n").over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("n")
    return (coded.withColumns({"start": start, "place": F.row_number().over(order)})
            .select("conv_id", "place", "start", "ids", (F.col("start") + F.col("head")).alias("loss_from"),
                    (F.col("start") + F.col("head") + F.col("learned")).alias("loss_to"), "formatted"))


def read_back(segments: DataFrame, path: str | None = None) -> DataFrame:
    """Turns as decoded from their ids: conv_id, place, role, text, and ``learned``, the text under the loss mask."""
    path = path or tokenizer_path("byte_bpe_50k.json")

    def turns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode, first = decoder(path).decode, decoder(path).get_vocab_size()
        plain = lambda ids: unescape(decode(ids, skip_special_tokens=False))
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                ids, start = row["ids"], row["start"]
                middle = ids.index(first + 1)
                masked = ids[row["loss_from"] - start : row["loss_to"] - start]
                rows.append((row["conv_id"], row["place"], plain(ids[1:middle]), plain(ids[middle + 1 : -1]), plain(masked), len(row["formatted"])))
            if rows:
                kinds = [pa.int64(), pa.int32(), pa.string(), pa.string(), pa.string(), pa.int64()]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                                 ["conv_id", "place", "role", "text", "learned", "formatted_chars"])

    return map_batches(segments, turns, "conv_id bigint, place int, role string, text string, learned string, formatted_chars bigint")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, write them, and describe each as read back.

    Returns conv_id, n_turns, turns_sha256 (role and text of each turn, each
    followed by a line end), loss_chars and loss_sha256 (all text under the loss
    mask) and formatted_chars. Turns stream through the digests in order, so a
    conversation of any length needs no more memory than one turn.
    """
    written = Scratch(turns.sparkSession, "chat-tokens").save(assemble(turns), "segments")

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        now, state = None, None
        for batch in batches:
            done = []
            for row in batch.to_pylist():
                if state is None or row["conv_id"] != now:
                    if state:
                        done.append((now, state[0], state[1].hexdigest(), state[2], state[3].hexdigest(), state[4]))
                    now, state = row["conv_id"], [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                state[0] += 1
                state[1].update(f"{row['role']}\n{row['text']}\n".encode())
                state[2] += len(row["learned"])
                state[3].update(row["learned"].encode())
                state[4] += row["formatted_chars"]
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*done), kinds)], names)
        if state:
            last = (now, state[0], state[1].hexdigest(), state[2], state[3].hexdigest(), state[4])
            yield pa.RecordBatch.from_arrays([pa.array([c], k) for c, k in zip(last, kinds)], names)

    ordered = read_back(written).repartition("conv_id").sortWithinPartitions("conv_id", "place")
    return map_batches(ordered, digest, "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, "
                                        "loss_sha256 string, formatted_chars bigint")
