"""Token shards in training order.

All documents form one stream of token ids, cut into sequences of equal length.
A keyed permutation gives each sequence its slot in the training order, and
every shard holds a fixed number of slots at a fixed stride.  So a training run
reads shards from start to end, and resumes at any slot by arithmetic alone.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scenelake.llm.encoding import encoder
from scenelake.llm.tables import stored
from scenelake.llm.word_hash import mix

SEQUENCE_TOKENS = 2048
SHARD_SEQUENCES = 256
_ROUNDS = 4
_DOCUMENTS = 256  # whose tokens are in memory at once


def permute(numbers: np.ndarray, n: int, key: int) -> np.ndarray:
    """Permute ``0 .. n - 1`` by a keyed Feistel network.

    The network permutes the next larger power of four; a number that it sends
    out of range is sent on until it lies within.
    """
    half = np.uint64(max(1, -(-(n - 1).bit_length() // 2)))
    mask = (np.uint64(1) << half) - np.uint64(1)
    moved = numbers.astype(np.uint64)
    out = np.arange(len(moved))
    while len(out):
        left, right = moved[out] >> half, moved[out] & mask
        for turn in range(_ROUNDS):
            left, right = right, left ^ (mix(right + np.uint64((key * _ROUNDS + turn) % 2**63)) & mask)
        moved[out] = left << half | right
        out = out[moved[out] >= n]
    return moved.astype(np.int64)


Batches = Iterator[pa.RecordBatch]


def _id_type(vocabulary_size: int) -> type:
    return np.uint16 if vocabulary_size <= 1 << 16 else np.uint32


def _stream(source: DataFrame, ids: Callable[[Batches], Batches], end_id: int, vocabulary_size: int, piece: int) -> DataFrame:
    """All tokens as bytes, ``piece`` at most in a row, with the task that read them and their place in its stream.

    ``ids`` turns the source's batches into ones whose last column has the token ids.
    """
    kind = _id_type(vocabulary_size)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, at = TaskContext.get().partitionId(), 0
        for batch in ids(batches):
            for part in (batch.column(batch.num_columns - 1)[i:i + _DOCUMENTS] for i in range(0, batch.num_rows, _DOCUMENTS)):
                sizes = np.array(part.value_lengths().fill_null(0), dtype=np.int64)
                ends = np.cumsum(sizes)[sizes > 0]  # an end mark follows each document that has tokens
                tokens = np.insert(np.array(part.flatten(), dtype=np.int64), ends, end_id)
                if len(tokens) and not 0 <= tokens.min() <= tokens.max() < vocabulary_size:
                    raise ValueError(f"token ids must lie between 0 and {vocabulary_size - 1}")
                tokens = tokens.astype(kind)
                starts = np.arange(0, len(tokens), piece)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(starts), task, dtype=np.int32)), pa.array(at + starts), pa.array([tokens[i:i + piece].tobytes() for i in starts], pa.binary())],
                    ["task", "at", "tokens"])
                at += len(tokens)

    return source.mapInArrow(run, "task int, at long, tokens binary")


def training_shards(
    encoded: DataFrame, end_id: int, key: int = 0, ids_column: str = "token_ids", vocabulary_size: int = 1 << 16, sequence: int = SEQUENCE_TOKENS, per_shard: int = SHARD_SEQUENCES,
) -> DataFrame:
    """Deal documents' token ids into shards of fixed-length sequences in training order.

    Returns ``shard``, ``first_slot``, ``sequences`` and ``tokens``: the shard's
    sequences one after the other, as little-endian ids of 16 bits, or of 32 if
    the vocabulary has over 65,536 tokens.  Shards are sorted.  ``end_id``
    follows each document and fills up the stream's last sequence.  Documents
    without tokens add nothing; a table without tokens gives no shards.  An id
    outside the vocabulary is an error.  Documents are taken in the order of
    the table's files, so the same files give the same shards.
    """
    stream = _stream(encoded.select(ids_column), lambda batches: batches, end_id, vocabulary_size, sequence)
    return _dealt(stored(stream, "stream"), end_id, key, vocabulary_size, sequence, per_shard)


def encoded_shards(
    docs: DataFrame, vocabulary_path: str, end_id: int, key: int = 0, text_column: str = "text", vocabulary_size: int = 1 << 16, sequence: int = SEQUENCE_TOKENS, per_shard: int = SHARD_SEQUENCES,
) -> DataFrame:
    """Encode texts and deal their token ids into shards, as ``training_shards`` does, in one pass."""
    source = docs.select(text_column)
    stream = _stream(source, encoder(source, vocabulary_path, text_column, "token_ids"), end_id, vocabulary_size, sequence)
    return _dealt(stored(stream, "stream"), end_id, key, vocabulary_size, sequence, per_shard)


def _dealt(stream: DataFrame, end_id: int, key: int, vocabulary_size: int, sequence: int, per_shard: int) -> DataFrame:
    """Cut the stream into sequences and deal them into shards by their slots."""
    kind = _id_type(vocabulary_size)
    width = np.dtype(kind).itemsize
    before, total = {}, 0
    for task, n in sorted(map(tuple, stream.groupBy("task").agg(F.sum(F.length("tokens") / width).cast("long")).collect())):  # one row for each task
        before[task], total = total, total + n
    count = -(-total // sequence)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:  # a row lies in one sequence or two
            start = np.array([before[task] for task in batch.column("task").to_pylist()], dtype=np.int64) + np.array(batch.column("at"), dtype=np.int64)
            number, tokens = start // sequence, batch.column("tokens").to_pylist()
            room = ((number + 1) * sequence - start) * width
            rest = [i for i, (a, b) in enumerate(zip(tokens, room, strict=True)) if len(a) > b]
            slots = permute(np.concatenate([number, number[rest] + 1]), count, key)
            at = np.concatenate([start - number * sequence, np.zeros(len(rest), dtype=np.int64)]).astype(np.int32)
            pieces = [a[:b] for a, b in zip(tokens, room, strict=True)] + [tokens[i][room[i]:] for i in rest]
            yield pa.RecordBatch.from_arrays([pa.array(slots), pa.array(at), pa.array(pieces, pa.binary())], ["slot", "at", "tokens"])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, filled = None, np.zeros(0, dtype=kind)

        def done() -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({
                "shard": [shard], "first_slot": [shard * per_shard], "sequences": pa.array([len(filled) // sequence], pa.int32()), "tokens": [filled.tobytes()]})

        for batch in batches:
            for number, slot, at, tokens in zip(*(batch.column(c).to_pylist() for c in ("shard", "slot", "at", "tokens")), strict=True):
                if number != shard:
                    if shard is not None:
                        yield done()
                    shard, filled = number, np.full(min(per_shard, count - number * per_shard) * sequence, end_id, dtype=kind)
                begin = (slot - shard * per_shard) * sequence + at
                filled[begin:begin + len(tokens) // width] = np.frombuffer(tokens, dtype=kind)
        if shard is not None:
            yield done()

    pieces = stream.mapInArrow(cut, "slot long, at int, tokens binary").withColumn("shard", F.floor(F.col("slot") / per_shard))
    ordered = pieces.repartitionByRange("shard").sortWithinPartitions("shard")
    return ordered.mapInArrow(write, "shard long, first_slot long, sequences int, tokens binary")


def read_slots(shards: DataFrame, first: int, sequence: int = SEQUENCE_TOKENS, width: int = 2) -> DataFrame:
    """Sequences from slot ``first`` on: ``slot`` and ``tokens`` bytes; earlier shards are skipped."""
    rows = shards.where(F.col("first_slot") + F.col("sequences") > first)
    slots = rows.select("first_slot", "tokens", F.explode(F.sequence("first_slot", F.col("first_slot") + F.col("sequences") - 1)).alias("slot")).where(F.col("slot") >= first)
    begin = ((F.col("slot") - F.col("first_slot")) * sequence * width + 1).cast("int")
    return slots.select("slot", F.substring("tokens", begin, F.lit(sequence * width)).alias("tokens"))


def write_shard_files(shards: DataFrame, path: str) -> DataFrame:
    """Write shards as binary files into the new folder ``path``, on any storage that Spark can write.

    A file holds consecutive shards, each followed by one line feed.  All shards
    but the last have one length, so a slot's bytes are found by arithmetic.
    Files appear once they are complete.  Returns ``file``, ``length`` and
    ``first_byte``, its place in the sequence of all files.
    """
    shards.select(F.col("tokens").cast("string")).write.text(path)
    files = shards.sparkSession.read.format("binaryFile").load(path).select(F.col("path").alias("file"), "length")
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)  # one row for each file
    return files.withColumn("first_byte", F.coalesce(F.sum("length").over(before), F.lit(0)))
