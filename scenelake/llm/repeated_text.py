"""Exact removal of long byte strings that occur earlier in the corpus.

A string's anchor is the smallest hash among its short grams, so equal strings
have equal anchors at equal places.  Consecutive strings that share an anchor
form a run; runs, not single strings, are compared across the corpus.  Only
where runs overlap without being equal are their strings compared one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scenelake.llm.tables import stored
from scenelake.llm.word_hash import SliceHashes, text_chunks

GRAM = 24


def anchors(grams: np.ndarray, width: int) -> np.ndarray:
    """Place of the smallest of each ``width`` consecutive hashes; of equals, the first."""
    best = grams & np.uint64(0xFFFFFFFF00000000) | np.arange(len(grams), dtype=np.uint64)
    size = 1
    while 2 * size <= width:
        best = np.minimum(best[:-size], best[size:])
        size *= 2
    if width > size:
        best = np.minimum(best[:size - width], best[width - size:])
    return (best & np.uint64(0xFFFFFFFF)).astype(np.int64)


def runs(data: np.ndarray, offsets: np.ndarray, length: int) -> dict[str, np.ndarray]:
    """Runs of strings with one anchor: ``text``, first and last start, gram and context hash.

    The context is all bytes that the run's strings cover.  No run leaves its text.
    """
    if len(data) < length:
        return {name: np.zeros(0, dtype=np.int64) for name in ("text", "low", "high", "gram", "context")}
    hashes = SliceHashes(data)
    at = np.arange(len(data) - GRAM + 1)
    grams = hashes.of(at, at + GRAM)
    anchor = anchors(grams, length - GRAM + 1)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:len(anchor)]
    start = np.flatnonzero(np.arange(len(anchor)) + length <= offsets[1:][text])
    anchor, text = anchor[start], text[start]
    begins = np.ones(len(start), dtype=bool)
    begins[1:] = (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])
    first = np.flatnonzero(begins)
    low, high = start[first], start[np.append(first[1:], len(start))[:len(first)] - 1]
    context = hashes.of(low, high + length)
    return {"text": text[first], "low": low, "high": high, "gram": grams[anchor[first]].view(np.int64), "context": context.view(np.int64)}


def _later(*order: np.ndarray) -> np.ndarray:
    """Which rows repeat an earlier row's first column, in the order of the others."""
    rows = np.lexsort(order[::-1])
    later = np.zeros(len(rows), dtype=bool)
    later[rows[1:]] = order[0][rows[1:]] == order[0][rows[:-1]]
    return later


def _all_runs(source: DataFrame, length: int) -> DataFrame:
    """Every run of every text; ``repeated`` if the same rows of input hold an earlier equal one.

    A context that very many documents share so leaves each batch only once.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, _, data, offsets in text_chunks(batch.column("text")):
                found = runs(data, offsets, length)
                ids = np.array(batch.column("id"))[a + found["text"]]
                repeated = _later(found["context"], ids, found["low"])
                key = np.where(repeated, found["context"] ^ ids * 0x9E3779B1 ^ found["low"] << 32, found["gram"])
                begin = offsets[found["text"]]
                yield pa.RecordBatch.from_arrays([
                    pa.array(ids), pa.array((found["low"] - begin).astype(np.int32)), pa.array((found["high"] - begin).astype(np.int32)),
                    pa.array((key >> 32).astype(np.int32)), pa.array(found["context"]), pa.array(repeated)],
                    ["id", "low", "high", "gram", "context", "repeated"])

    return source.mapInArrow(run, "id long, low int, high int, gram int, context long, repeated boolean")


def _compare_runs(found: DataFrame) -> DataFrame:
    """Keep runs that repeat an earlier one, and ``open`` ones that may do so in part."""
    by_gram = found.repartition("gram")
    same, near = Window.partitionBy("gram", "context"), Window.partitionBy("gram")
    judged = by_gram.withColumn("first", F.min(F.when(~F.col("repeated"), F.struct("id", "low"))).over(same))
    judged = judged.withColumn("open", F.min("context").over(near) != F.max("context").over(near))
    judged = judged.withColumn("repeated", F.col("repeated") | (F.struct("id", "low") > F.col("first")))
    return judged.where("repeated OR open").select("id", "low", "high", "gram", "repeated")


def _snippets(source: DataFrame, unsettled: DataFrame, length: int) -> DataFrame:
    """The bytes that each unsettled run covers."""
    by_text = unsettled.groupBy("id").agg(F.collect_list(F.struct("low", "high", "gram")).alias("runs"))
    bytes_of = F.substring(F.col("text").cast("binary"), F.col("run.low") + 1, F.col("run.high") - F.col("run.low") + length)
    rows = source.join(by_text, "id").select("id", "text", F.explode("runs").alias("run"))
    return rows.select("id", F.col("run.low").alias("low"), F.col("run.gram").alias("gram"), bytes_of.alias("bytes"))


def _compare_strings(snippets: DataFrame, length: int) -> DataFrame:
    """Strings of unsettled runs: those that repeat an earlier one have no ``string`` hash.

    Equal strings lie under one gram.  Grams are sorted, so all but the first
    and last gram of a batch are complete in it and settled at once; strings of
    those two keep their hash, to be compared across the corpus.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, data, offsets in text_chunks(batch.column("bytes").cast(pa.large_binary()), 1 << 23):
                counts = np.maximum(np.diff(offsets) - length + 1, 0)
                row = np.repeat(np.arange(b - a), counts)
                place = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
                start = offsets[row] + place
                string = SliceHashes(data).of(start, start + length)
                ids, low = np.array(batch.column("id"))[a:b][row], np.array(batch.column("low"))[a:b][row] + place
                gram = np.array(batch.column("gram"))[a:b]
                whole = ((gram != gram[0]) & (gram != gram[-1]))[row]
                later = _later(string, ids, low)
                kept = later | ~whole
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[kept]), pa.array(low[kept].astype(np.int32)), pa.array(string.view(np.int64)[kept], mask=later[kept])], ["id", "low", "string"])

    return snippets.repartition("gram").sortWithinPartitions("gram").mapInArrow(run, "id long, low int, string long")


def repeated_spans(source: DataFrame, length: int) -> DataFrame:
    """First and last starts (``low``, ``high``) of strings that also start earlier, by ``id``."""
    judged = stored(_compare_runs(_all_runs(source, length)), "runs")
    whole = judged.where("repeated").select("id", "low", "high")
    strings = stored(_compare_strings(_snippets(source, judged.where("NOT repeated"), length), length), "strings")
    left = strings.where("string IS NOT NULL")
    firsts = left.groupBy("string").agg(F.min(F.struct("id", "low")).alias("first"), F.count("*").alias("n")).where("n > 1")
    later = left.join(firsts, "string").where(F.struct("id", "low") > F.col("first"))
    single = strings.where("string IS NULL").select("id", "low").unionByName(later.select("id", "low"))
    return whole.unionByName(single.withColumn("high", F.col("low")))


def remove_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", length: int = 100) -> DataFrame:
    """Remove each byte covered by a ``length``-byte string that also starts earlier.

    Earlier means in a document of smaller id, or further ahead in the same
    document; strings are judged on the input and never cross documents.
    Returns ``id``, ``n_bytes``, ``removed`` (maximal spans of UTF-8 bytes, end
    exclusive) and ``kept`` (the remaining bytes) for each input row.

    Ids are whole numbers.  A null text is empty.  Rows that share an id count
    as one document at one place: they don't remove each other's text, and
    share their spans; rows without an id come last and are one such document.
    """
    last = F.lit(2**63 - 1)
    source = docs.select(F.coalesce(F.col(id_column).cast("long"), last).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    spans = repeated_spans(source, length).groupBy("id").agg(F.collect_list(F.struct("low", "high")).alias("spans"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, data, offsets in text_chunks(batch.column("text")):
                spans = batch.column("spans")[a:b]
                row = np.repeat(np.arange(b - a), np.array(spans.value_lengths().fill_null(0)))
                pairs = spans.flatten()
                begin = np.minimum(offsets[row] + np.array(pairs.field("low"), dtype=np.int64), offsets[row + 1])
                end = np.minimum(offsets[row] + np.array(pairs.field("high"), dtype=np.int64) + length, offsets[row + 1])
                depth = np.zeros(len(data) + 1, dtype=np.int64)
                np.add.at(depth, begin, 1)
                np.add.at(depth, end, -1)
                gone = np.cumsum(depth[:-1]) > 0
                removed, kept = [], []
                for low, high in zip(offsets[:-1], offsets[1:], strict=True):
                    own = gone[low:high]
                    edges = np.flatnonzero(np.diff(np.concatenate([[False], own, [False]]).astype(np.int8)))
                    removed.append([{"low": x, "high": y} for x, y in edges.reshape(-1, 2).tolist()])
                    kept.append(data[low:high][~own].tobytes())
                kind = pa.list_(pa.struct([("low", pa.int32()), ("high", pa.int32())]))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id")[a:b], pa.array(np.diff(offsets)), pa.array(removed, kind), pa.array(kept, pa.binary())], ["id", "n_bytes", "removed", "kept"])

    result = source.join(spans, "id", "left").mapInArrow(run, "id long, n_bytes long, removed array<struct<low: int, high: int>>, kept binary")
    return result.withColumn("id", F.nullif("id", last))
