"""Packing documents into sequences of equal length in which every source keeps its share of the tokens.

The documents of a source wait in a queue. Sources take turns; a turn gives one slot of tokens to the source that is
furthest behind its share of all tokens. So at any point, each source has got its share but for a slot or so, and all
queues end together. What a source is owed carries over from one sequence to the next, and from one task to the next.

No task waits for another. The slots of a queue fall due at equal distances over the whole run, so the turn of a slot
follows from the number of slots in each queue. A task only has to know where in its queue a document begins.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlake.llm.common import saved, small_batches, small_side

#: Tokens of a sequence, and of a slot.
SEQUENCE, SLOT = 1024, 256

#: Token that ends each document.
END = 0

#: Queues at most; if there are more sources, those with one hash share a queue.
QUEUES = 1024

#: How the tokenizer splits text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def load_tokenizer(folder: str) -> tiktoken.Encoding:
    """The byte-level tokenizer of 50,257 tokens whose ranks lie in ``folder``."""
    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte_bpe_50k", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={"<|endoftext|>": len(ranks)})


def tokenize(docs: DataFrame, folder: str) -> DataFrame:
    """``doc_id, queue, task, before, tokens, ids``: each document's token ids (32 bits each, little-endian).

    ``before`` counts the tokens of earlier documents with the same queue in the same task.
    """
    small_batches(docs.sparkSession)
    shared = F.pmod(F.xxhash64("source"), F.lit(QUEUES)).cast("string")
    few = docs.select("source").distinct().limit(QUEUES + 1).count() <= QUEUES
    queue = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")) if few else shared
    queued = docs.select("doc_id", queue.alias("queue"), "text")
    schema = queued.select("doc_id", "queue", F.lit(0).alias("task"), *[F.lit(0).cast("long").alias(c) for c in ("before", "tokens")], F.lit(b"").alias("ids")).schema

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, task, queued = load_tokenizer(folder), TaskContext.get().partitionId(), {}
        for batch in batches:
            before, tokens, ids = [], [], []
            for queue, text in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                own = np.array([*tokenizer.encode(text or "", allowed_special="all"), END], "<u4")
                before.append(queued.get(queue, 0))
                queued[queue] = before[-1] + len(own)
                tokens.append(len(own))
                ids.append(own.tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array([task] * len(ids), pa.int32()), pa.array(before), pa.array(tokens), pa.array(ids, pa.binary())],
                names=["doc_id", "queue", "task", "before", "tokens", "ids"],
            )

    return queued.mapInArrow(encode, schema)


class Turns:
    """Where in the packed stream each token of each queue lies."""

    def __init__(self, tokens: list[int]):
        """``tokens`` of each queue, which may be more than 64 bits can count when multiplied."""
        self.slots = [n // SLOT for n in tokens]
        self.exact = np.int64 if 4 * max(self.slots, default=0) ** 2 < 1 << 63 else object
        rest = [n % SLOT for n in tokens]
        self.rest = sum(self.slots) * SLOT + np.cumsum([0] + rest)[:-1]  # what fills no slot comes last, queue by queue

    def place(self, queue: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Place in the stream of the token ``at`` each queue. The rest of its slot follows it.

        Of ``n`` slots, number ``r`` falls due at ``(2r + 1) / 2n`` of the run; of two due at once, that of the earlier queue
        comes first. The turn of a slot is the number of slots before it in all queues.
        """
        slot, inside = at // SLOT, at % SLOT
        own = np.array(self.slots, self.exact)[queue]
        due, whole = (2 * slot + 1).astype(self.exact), slot < own
        turn = np.zeros(len(at), np.int64)
        for other, n in enumerate(self.slots):
            earlier = (due * n + own - (other > queue)) // np.maximum(2 * own, 1)
            turn += np.where(other == queue, slot, earlier).astype(np.int64)
        return np.where(whole, turn * SLOT, self.rest[queue]) + inside


def cut(queue: np.ndarray, start: np.ndarray, tokens: np.ndarray, turns: Turns) -> tuple[np.ndarray, ...]:
    """Pieces of documents that lie at ``start`` in their queues: document, first token, length, place in the stream."""
    first, last = start // SLOT, (start + tokens - 1) // SLOT
    pieces = last - first + 1
    doc = np.repeat(np.arange(len(start)), pieces)
    slot = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces) + first[doc]
    begin = np.maximum(slot * SLOT, start[doc])
    length = np.minimum((slot + 1) * SLOT, (start + tokens)[doc]) - begin
    place = turns.place(queue[doc], begin)
    over = np.maximum(place % SEQUENCE + length - SEQUENCE, 0)  # only what fills no slot can cross into the next sequence
    more = np.flatnonzero(over)
    kept = length - over
    parts = (doc, begin - start[doc], kept, place), (doc[more], (begin - start[doc] + kept)[more], over[more], (place + kept)[more])
    return tuple(np.concatenate(pair) for pair in zip(*parts))


def pack(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """``doc_id, start, length, ids, doc_tokens, sequence_id, offset``: one row per piece of a document.

    Each document becomes its tokens and an end token. A piece holds ``length`` of them from ``start`` on and lies at
    ``offset`` in its sequence. All sequences have 1,024 tokens but the last, which is padded by who uses it.

    A NULL or empty text is an end token alone; documents without a source have a queue of their own; repeated rows are
    packed each. An empty table gives no rows. ``folder`` holds the tokenizer files, by default that of TOKENIZER_DIR.
    """
    encoded = saved(tokenize(docs, folder or os.environ["TOKENIZER_DIR"]), "packing-tokens")
    sums = encoded.groupBy("queue", "task").agg(F.sum("tokens").alias("total"))
    earlier = Window.partitionBy("queue").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    queues = sums.groupBy("queue").agg(F.sum("total").alias("total")).orderBy("queue").collect()  # QUEUES + 1 at most
    begins = sums.select("queue", "task", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("begins"))
    placed = encoded.join(small_side(begins, "packing-queues"), ["queue", "task"]).select(
        "doc_id", "queue", (F.col("begins") + F.col("before")).alias("start"), "tokens", "ids"
    )
    number = {row["queue"]: i for i, row in enumerate(queues)}
    shared = docs.sparkSession.sparkContext.broadcast((number, Turns([row["total"] for row in queues])))
    long = [F.lit(0).cast("long").alias(c) for c in ("start", "length", "doc_tokens", "sequence_id", "offset")]
    schema = placed.select("doc_id", *long[:2], "ids", *long[2:]).schema

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, turns = shared.value
        for batch in batches:
            queue = np.array([number[q] for q in batch.column(1).to_pylist()], np.int64)
            start, tokens = batch.column(2).to_numpy(), batch.column(3).to_numpy()
            doc, first, length, place = cut(queue, start, tokens, turns)
            ids = batch.column(4).to_pylist()
            own = [ids[d][4 * a : 4 * (a + n)] for d, a, n in zip(doc.tolist(), first.tolist(), length.tolist())]
            columns = [batch.column(0).take(pa.array(doc)), first, length, pa.array(own, pa.binary()), tokens[doc], place // SEQUENCE, place % SEQUENCE]
            yield pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], names=schema.names)

    return placed.mapInArrow(pieces, schema)


def sequences(pieces: DataFrame) -> DataFrame:
    """``sequence_id, ids``: the token ids of each packed sequence in order."""
    in_order = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return pieces.groupBy("sequence_id").agg(F.concat_ws("", F.transform(in_order, lambda p: F.hex(p["ids"]))).alias("ids")).withColumn("ids", F.unhex("ids"))


def packing_report(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """The pieces of all documents with a checksum of their token ids instead of the ids."""
    return pack(docs, folder).select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
