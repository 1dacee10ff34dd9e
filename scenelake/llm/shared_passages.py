"""Removal of long word passages that an earlier document holds.

Passages meet through anchors: the smallest hash among the short grams of a
window, which equal windows have at equal places.  The first document with an
anchor is its reference.  Reference passages become suffix automata of bounded
size, and all other passages with their anchors stream through them.  Windows
that match no reference are then compared with each other by their hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scenelake.llm.repeated_text import anchors
from scenelake.llm.suffix_automaton import SuffixAutomaton
from scenelake.llm.tables import stored
from scenelake.llm.word_hash import NON_SPACE, grams, text_chunks, words

GRAM = 8
#: Words of one document whose passages share an automaton.
SHARD_WORDS = 4096
#: Passages of one anchor that stream through one copy of its automaton.
STREAM_PASSAGES = 250

_RUN = "struct<low: int, high: int, open: boolean>"


def window_runs(hashes: np.ndarray, first: np.ndarray, length: int) -> dict[str, np.ndarray]:
    """Runs of windows with one anchor: ``text``, first and last start, and the anchor's gram."""
    if len(hashes) < length:
        return {name: np.zeros(0, dtype=np.int64) for name in ("text", "low", "high", "gram")}
    short = grams(hashes, GRAM)
    anchor = anchors(short, length - GRAM + 1)
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))[:len(anchor)]
    start = np.flatnonzero(np.arange(len(anchor)) + length <= first[1:][text])
    anchor, text = anchor[start], text[start]
    begins = np.ones(len(start), dtype=bool)
    begins[1:] = (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])
    at = np.flatnonzero(begins)
    low, high = start[at], start[np.append(at[1:], len(start))[:len(at)] - 1]
    return {"text": text[at], "low": low - first[text[at]], "high": high - first[text[at]], "gram": short[anchor[at]].view(np.int64)}


def _all_runs(source: DataFrame, length: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, _, data, offsets in text_chunks(batch.column("text")):
                found = words(data, offsets, NON_SPACE, fold=False)
                runs = window_runs(found.hashes, found.first, length)
                ids, docs = (np.array(batch.column(c))[a + runs["text"]] for c in ("id", "doc"))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids), pa.array(docs), pa.array(runs["low"], pa.int32()), pa.array(runs["high"], pa.int32()), pa.array(runs["gram"])],
                    ["id", "doc", "low", "high", "gram"])

    return source.mapInArrow(run, "id long, doc long, low int, high int, gram long")


def _shared_runs(runs: DataFrame) -> DataFrame:
    """Runs whose anchor occurs in several documents, with the place of the anchor's reference.

    ``open`` tells whether a window may recur without being in the reference;
    ``copies`` is how many copies of the reference's automaton its passages need.
    """
    firsts = runs.groupBy("gram").agg(F.min(F.struct("id", "low")).alias("first"), F.max("id").alias("last"), F.count("*").alias("n"))
    firsts = firsts.where("first.id < last").select(
        "gram", F.col("first.id").alias("hub"), F.col("first.low").alias("hub_low"), (F.col("n") > 2).alias("open"),
        F.ceil(F.col("n") / STREAM_PASSAGES).cast("int").alias("copies"))
    found = runs.join(stored(firsts, "references"), "gram")
    return found.select("id", "doc", F.struct(
        "low", "high", "open", "hub", F.floor(F.col("hub_low") / SHARD_WORDS).cast("int").alias("shard"), "copies",
        ((F.col("id") == F.col("hub")) & (F.col("low") == F.col("hub_low"))).alias("reference")).alias("run"))


def _passages(source: DataFrame, shared: DataFrame, length: int) -> DataFrame:
    """The words under the runs, neighbouring runs of one reference together."""
    by_text = shared.groupBy("id", "doc").agg(F.sort_array(F.collect_list("run")).alias("runs"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, data, offsets in text_chunks(batch.column("text")):
                found = words(data, offsets, NON_SPACE, fold=False)
                runs = batch.column("runs")[a:b]
                row = np.repeat(np.arange(b - a), np.array(runs.value_lengths()))
                flat = runs.flatten()
                low, high, hub, shard, reference, copies = (np.array(flat.field(c)) for c in ("low", "high", "hub", "shard", "reference", "copies"))
                joined = (np.diff(row) == 0) & (np.diff(hub) == 0) & (np.diff(shard) == 0) & (np.diff(reference.astype(np.int8)) == 0) & (low[1:] <= high[:-1] + length)
                first = np.flatnonzero(np.append(True, ~joined))[:len(row)]
                ends = np.append(first[1:], len(row))[:len(first)]
                begin, end = found.first[row[first]] + low[first], np.minimum(found.first[row[first]] + high[ends - 1] + length, found.first[row[first] + 1])
                most = np.maximum.reduceat(copies, first) if len(first) else copies
                sizes = end - begin
                bounds = np.append(0, np.cumsum(sizes))
                taken = np.repeat(begin - bounds[:-1], sizes) + np.arange(bounds[-1])
                yield pa.RecordBatch.from_arrays(
                    [*(pa.array(np.array(batch.column(c))[a:b][row[first]]) for c in ("id", "doc")), pa.array(hub[first]), pa.array(shard[first]), pa.array(reference[first]), pa.array(most), pa.array(low[first]),
                     pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(found.hashes[taken].view(np.int64))),
                     pa.ListArray.from_arrays(pa.array(np.append(first, len(row)), pa.int32()), pa.StructArray.from_arrays([flat.field(c) for c in ("low", "high", "open")], ["low", "high", "open"]))],
                    ["id", "doc", "hub", "shard", "reference", "copies", "begin", "words", "runs"])

    held = source.join(by_text, ["id", "doc"])
    found = held.mapInArrow(run, f"id long, doc long, hub long, shard int, reference boolean, copies int, begin int, words array<long>, runs array<{_RUN}>")
    copy = F.when(F.col("reference"), F.sequence(F.lit(0), F.col("copies") - 1)).otherwise(F.array(F.pmod(F.hash("id"), "copies")))
    return found.withColumn("copy", F.explode(copy)).drop("copies")


def _match(passages: DataFrame, length: int) -> DataFrame:
    """Runs of windows that lie in their reference, and ``window`` hashes of those still open."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, automaton, reference = None, None, []
        for batch in batches:
            low, high, docs, hashes = [], [], [], []
            columns = [batch.column(c).to_pylist() for c in ("hub", "shard", "copy", "reference", "id", "doc", "begin")]
            for i, (*group, is_reference, number, doc, begin) in enumerate(zip(*columns, strict=True)):
                if group != key:
                    key, automaton, reference = group, None, []
                sequence = np.array(batch.column("words")[i].values)
                if is_reference:
                    reference += [*sequence.tolist(), -len(reference) - 1 - (1 << 64)]  # ends with a word that occurs nowhere else
                    continue
                if number > key[0]:
                    automaton = automaton or SuffixAutomaton(reference)
                    matched = np.array(automaton.match_lengths(sequence.tolist()))[length - 1:] >= length
                else:
                    matched = np.zeros(len(sequence) - length + 1, dtype=bool)
                own = np.zeros(len(matched) + 2, dtype=np.int8)
                runs = batch.column("runs")[i].values
                left = np.zeros(len(matched), dtype=bool)
                for a, b, is_open in zip(*(runs.field(c).to_pylist() for c in ("low", "high", "open")), strict=True):
                    own[a - begin + 1:b - begin + 2] = 1
                    left[a - begin:b - begin + 1] = is_open
                edges = np.flatnonzero(np.diff(own * np.concatenate([[0], matched, [0]]))).reshape(-1, 2)
                single = np.flatnonzero(left & ~matched)
                low += [edges[:, 0] + begin, single + begin]
                high += [edges[:, 1] - 1 + begin, single + begin]
                docs.append(np.tile([[number], [doc]], len(edges) + len(single)))
                hashes += [np.zeros(len(edges), dtype=np.int64), grams(sequence.view(np.uint64), length)[single].view(np.int64)]
            if docs:
                hashes = np.concatenate(hashes)
                yield pa.RecordBatch.from_arrays(
                    [*map(pa.array, np.concatenate(docs, axis=1)), pa.array(np.concatenate(low), pa.int32()), pa.array(np.concatenate(high), pa.int32()), pa.array(hashes, mask=hashes == 0)],
                    ["id", "doc", "low", "high", "window"])

    keys = ["hub", "shard", "copy"]
    dealt = passages.repartition(*keys).sortWithinPartitions(*keys, F.desc("reference"))
    return dealt.mapInArrow(run, "id long, doc long, low int, high int, window long")


def shared_spans(source: DataFrame, length: int) -> DataFrame:
    """First and last starts (``low``, ``high``) of windows that a document of smaller ``id`` holds."""
    runs = stored(_all_runs(source, length), "window_runs")
    matched = stored(_match(_passages(source, _shared_runs(runs), length), length), "matched")
    left = matched.where("window IS NOT NULL")
    firsts = left.groupBy("window").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last").drop("last")
    later = left.join(stored(firsts, "first_windows"), "window").where("id > first")
    return matched.where("window IS NULL").select("id", "doc", "low", "high").unionByName(later.select("id", "doc", "low", "high"))


def remove_shared_passages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", length: int = 50) -> DataFrame:
    """Remove each word covered by ``length`` consecutive words that a document of smaller id holds.

    Words lie between white space and are compared as they stand.  Passages are
    judged on the input, not on what is left.  Returns ``id``, ``n_words``,
    ``removed`` (maximal spans of word numbers, end exclusive) and ``kept``
    (the remaining words, joined by one space) for each input row.

    Ids are whole numbers.  A null text has no words.  Rows that share an id
    count as one document and don't remove each other's words; rows without an
    id come last and are one such document.  An empty table gives an empty result.
    """
    last = F.lit(2**63 - 1)
    text = F.coalesce(F.col(text_column), F.lit(""))
    source = docs.select(F.coalesce(F.col(id_column).cast("long"), last).alias("id"), F.xxhash64(text).alias("doc"), text.alias("text"))
    spans = shared_spans(source, length).groupBy("id", "doc").agg(F.collect_list(F.struct("low", "high")).alias("spans"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, data, offsets in text_chunks(batch.column("text")):
                found = words(data, offsets, NON_SPACE, fold=False)
                spans = batch.column("spans")[a:b]
                row = np.repeat(np.arange(b - a), np.array(spans.value_lengths().fill_null(0)))
                pairs = spans.flatten()
                depth = np.zeros(len(found.starts) + 1, dtype=np.int64)
                np.add.at(depth, np.minimum(found.first[row] + np.array(pairs.field("low"), dtype=np.int64), found.first[row + 1]), 1)
                np.add.at(depth, np.minimum(found.first[row] + np.array(pairs.field("high"), dtype=np.int64) + length, found.first[row + 1]), -1)
                gone = np.cumsum(depth[:-1]) > 0
                raw, removed, kept = data.tobytes(), [], []
                for low, high in zip(found.first[:-1], found.first[1:], strict=True):
                    edges = np.flatnonzero(np.diff(np.concatenate([[False], gone[low:high], [False]]).astype(np.int8)))
                    removed.append([{"low": x, "high": y} for x, y in edges.reshape(-1, 2).tolist()])
                    stay = low + np.flatnonzero(~gone[low:high])
                    kept.append(b" ".join([raw[x:y] for x, y in zip(found.starts[stay].tolist(), found.ends[stay].tolist(), strict=True)]))
                kind = pa.list_(pa.struct([("low", pa.int32()), ("high", pa.int32())]))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id")[a:b], pa.array(np.diff(found.first)), pa.array(removed, kind), pa.array(kept, pa.binary()).cast(pa.string())], ["id", "n_words", "removed", "kept"])

    result = source.join(spans, ["id", "doc"], "left").mapInArrow(run, "id long, n_words long, removed array<struct<low: int, high: int>>, kept string")
    return result.withColumn("id", F.nullif("id", last))
