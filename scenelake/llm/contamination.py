"""Benchmark passages in training documents, found by winnowed fingerprints.

Both sides keep the smallest k-gram hash of each sliding window, so a shared
span of a window's length always leaves a common fingerprint.  Each meeting of
fingerprints is then extended, word by word, to the whole shared span.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scenelake.llm.tables import stored
from scenelake.llm.word_hash import ALPHANUMERIC, Words, grams, text_chunks, words

GRAM = 5
#: Bits of the filter that tasks test fingerprints with.  Its size never changes;
#: a larger benchmark lets more fingerprints through to the exact join.
FILTER_BITS = 1 << 24


def winnow(hashes: np.ndarray, spans: np.ndarray, width: int) -> np.ndarray:
    """Places of the smallest hash in each window of ``width`` hashes.

    ``spans`` holds the places of windows that lie in one text.  Of equal
    hashes the last counts, so equal windows choose alike.
    """
    if not len(spans):
        return spans
    best = spans.copy()
    for k in range(1, width):
        best = np.where(hashes[spans + k] <= hashes[best], spans + k, best)
    return np.unique(best)


def _fingerprints(found: Words, window: int, short: tuple[int, ...]) -> list[tuple[int, np.ndarray, np.ndarray]]:
    """Span length, first words and hashes of the fingerprints, by window length.

    Texts shorter than ``window`` are one whole window, so for each length in
    ``short`` every run of that many words is a fingerprint of its own.
    """
    n = len(found.hashes)
    room = np.repeat(found.first[1:], np.diff(found.first)) - np.arange(n)  # words from here to the text's end
    of_grams = grams(found.hashes, GRAM)
    places = winnow(of_grams, np.flatnonzero(room >= window), window - GRAM + 1)
    chosen = [(window, places, of_grams[places])]
    for length in short:
        places = np.flatnonzero(room >= length)
        chosen.append((length, places, grams(found.hashes, length)[places] + np.uint64(length)))
    return chosen


def _speller(data: np.ndarray, found: Words) -> Callable[[int, int], list[str]]:
    """A function that gives the words from one place to another, in lower case."""
    raw = data.tobytes().lower()  # changes A-Z only
    return lambda low, high: [raw[a:b].decode() for a, b in zip(found.starts[low:high], found.ends[low:high], strict=True)]


def _spans(source: DataFrame, window: int, short: tuple[int, ...], wanted: np.ndarray | None, whole: bool) -> DataFrame:
    """Per text: ``id``, ``n_words`` and its fingerprints with the words around them.

    ``before`` and ``after`` are the words that can belong to one window with
    the fingerprint.  ``wanted`` filters fingerprints by some bits of their
    hash.  With ``whole``, short fingerprints must be a text's all words.
    """
    kind = source.schema["id"].dataType.simpleString()
    reach = window - GRAM

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, data, offsets in text_chunks(batch.column("text")):
                found = words(data, offsets, ALPHANUMERIC)
                spell = _speller(data, found)
                marks: list[list[dict]] = [[] for _ in range(b - a)]
                for length, places, hashes in _fingerprints(found, window, short):
                    if wanted is not None:
                        low = hashes & np.uint64(FILTER_BITS - 1)
                        hit = wanted[low >> np.uint64(6)] >> (low & np.uint64(63)) & np.uint64(1) == 1
                        places, hashes = places[hit], hashes[hit]
                    texts = np.searchsorted(found.first, places, side="right") - 1
                    for place, value, text in zip(places.tolist(), hashes.view(np.int64).tolist(), texts.tolist(), strict=True):
                        low, high = int(found.first[text]), int(found.first[text + 1])
                        size = GRAM if length == window else length
                        if length < window and whole and high - low != length:
                            continue
                        more = reach if length == window else 0
                        marks[text].append({
                            "hash": value, "length": length, "at": place - low, "gram": spell(place, place + size),
                            "before": spell(max(low, place - more), place)[::-1],
                            "after": spell(place + size, min(high, place + size + more))})
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id")[a:b], pa.array(np.diff(found.first)), pa.array(marks, _MARKS)], ["id", "n_words", "marks"])

    return source.mapInArrow(run, (
        f"id {kind}, n_words long, marks array<struct<hash: long, length: int, at: int, "
        "gram: array<string>, before: array<string>, after: array<string>>>"))


_MARKS = pa.list_(pa.struct([
    ("hash", pa.int64()), ("length", pa.int32()), ("at", pa.int32()),
    ("gram", pa.list_(pa.string())), ("before", pa.list_(pa.string())), ("after", pa.list_(pa.string()))]))


def _agreement(a: Column, b: Column) -> Column:
    """How many leading elements two arrays share."""
    same = F.zip_with(a, b, lambda x, y: F.coalesce(x == y, F.lit(False)))
    differs = F.array_position(same, False)
    return F.when(differs > 0, differs - 1).otherwise(F.size(same)).cast("int")


def _filter(hashes: DataFrame) -> np.ndarray:
    """Which values of a hash's low bits occur: at most one bit for each value."""
    low = hashes.select(F.col("hash").bitwiseAND(F.lit(FILTER_BITS - 1)).alias("low"))
    packed = low.selectExpr("CAST(low DIV 64 AS INT) AS word", "SHIFTLEFT(1L, CAST(low % 64 AS INT)) AS bit")
    rows = packed.groupBy("word").agg(F.bit_or("bit").alias("bits")).collect()
    bits = np.zeros(FILTER_BITS // 64, dtype=np.int64)
    for row in rows:
        bits[row["word"]] = row["bits"]
    return bits.view(np.uint64)


def find_passages(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", item_id: str = "item_id", text_column: str = "text", window: int = 10) -> tuple[DataFrame, DataFrame]:
    """Find every run of ``window`` words that a document shares with an item.

    Words are runs of digits, letters and characters beyond ASCII, with A-Z
    lower-cased.  An item of fewer than ``window`` words, but not none, is one
    window.  Returns two tables: ``id, n_words`` for each document row, and
    ``id, item, low, high`` for shared spans, in words, which may overlap.

    Null and empty texts have no words and share nothing.  Documents that share
    an id are looked at one by one, but their spans come under one id; spans of
    documents or items without an id are found but stay without one.
    """
    source = items.select(F.col(item_id).alias("id"), F.col(text_column).alias("text"))
    every = tuple(range(1, window))
    marked = stored(_spans(source, window, every, None, whole=True), "items")
    marks = marked.select(F.col("id").alias("item"), F.explode("marks").alias("theirs"))
    marks = marks.select("item", "theirs", F.col("theirs.hash").alias("hash"), F.col("theirs.length").alias("length"))
    short = tuple(r["length"] for r in marks.where(F.col("length") < window).select("length").distinct().collect())
    wanted = _filter(marks)

    source = docs.select(F.col(doc_id).alias("id"), F.col(text_column).alias("text"))
    read = stored(_spans(source, window, short, wanted, whole=False), "documents")
    ours = read.select("id", F.explode("marks").alias("ours"))
    ours = ours.select("id", "ours", F.col("ours.hash").alias("hash"), F.col("ours.length").alias("length"))
    met = ours.join(marks, ["hash", "length"]).where(F.col("ours.gram") == F.col("theirs.gram"))
    spans = met.select(
        "id", "item", "length",
        (F.col("ours.at") - _agreement(F.col("ours.before"), F.col("theirs.before"))).alias("low"),
        (F.col("ours.at") + F.size("ours.gram") + _agreement(F.col("ours.after"), F.col("theirs.after"))).alias("high"))
    return read.select("id", "n_words"), spans.where("high - low >= length").select("id", "item", "low", "high").distinct()


def covered_words(spans: DataFrame) -> DataFrame:
    """Per ``id``, ``n_covered``: how many words lie in at least one span."""
    earlier = Window.partitionBy("id").orderBy("low", "high").rowsBetween(Window.unboundedPreceding, -1)
    new = F.col("high") - F.greatest("low", F.max("high").over(earlier))
    fresh = spans.select("id", "low", "high").distinct().select("id", F.greatest(new, F.lit(0)).alias("new"))
    return fresh.groupBy("id").agg(F.sum("new").alias("n_covered"))
