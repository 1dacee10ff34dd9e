"""Phrases that occur more often than their parts suggest.

The mining is relational.  The occurrences of words form a relation sorted by
text and place.  Joining it with itself on neighbouring places gives the
occurrences of longer phrases, which are counted by group; only occurrences of
frequent phrases are extended further.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scenelake.llm.encoding import SharedTables
from scenelake.llm.tables import stored
from scenelake.llm.word_hash import LOWER, mix, text_chunks, words

#: Bytes of words between white space and the marks that end a piece.
IN_WORD = np.ones(256, dtype=bool)
IN_WORD[[*b" .,;:!?", *range(0x09, 0x0E)]] = False
_ENDS_PIECE = ~IN_WORD
_ENDS_PIECE[[0x20, 0x09]] = False

#: Bits of the table that tells frequent phrases from others.  It bounds the table, not the phrases:
#: a rare phrase whose bit is set by another one is extended in vain, and the exact counts drop it.
FILTER_BITS = 1 << 26
#: Words and phrase occurrences that a task counts in memory before it passes their counts on.
_WORDS, _OCCURRENCES = 1 << 18, 1 << 18
_BATCH = 1 << 16
_DOCUMENTS = 256  # whose phrases are in memory at once


def _pair(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Id of the phrase that begins with phrase ``left`` and ends with ``right``, which is one word further."""
    return mix(left * np.uint64(0x9E3779B97F4A7C15) + mix(right)) | np.uint64(1)


def _counted(tables: Iterator[pa.Table]) -> Iterator[pa.RecordBatch]:
    """Sum ``n`` by word within a task, a bounded number of rows at a time."""
    held: list[pa.Table] = []

    def total() -> pa.Table:
        summed = pa.concat_tables(held).group_by("id", use_threads=False).aggregate([("n", "sum"), ("lang", "first"), ("word", "first")])
        return summed.select(["id", "lang_first", "word_first", "n_sum"]).rename_columns(["id", "lang", "word", "n"])

    for table in tables:
        held.append(table)
        if sum(map(len, held)) >= _WORDS:
            held = [total()]
            if len(held[0]) >= _WORDS // 2:
                yield from held.pop().to_batches(_BATCH)
    if held:
        yield from total().to_batches(_BATCH)
    held.clear()
    pa.default_memory_pool().release_unused()  # the process lives on and serves later tasks


def _counted_pairs(pairs: Iterator[tuple[np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
    """Count equal pairs of phrases within a task, a bounded number of occurrences at a time."""
    heads: list[np.ndarray] = []
    tails: list[np.ndarray] = []

    def counts() -> Iterator[pa.RecordBatch]:
        head, tail = np.concatenate(heads), np.concatenate(tails)
        heads.clear()
        tails.clear()
        _, at, n = np.unique(_pair(head, tail), return_index=True, return_counts=True)
        for i in range(0, len(at), _BATCH):
            part = at[i:i + _BATCH]
            yield pa.RecordBatch.from_arrays([pa.array(head[part].view(np.int64)), pa.array(tail[part].view(np.int64)), pa.array(n[i:i + _BATCH])], ["head", "tail", "n"])

    for head, tail in pairs:
        heads.append(head)
        tails.append(tail)
        if sum(map(len, heads)) >= _OCCURRENCES:
            yield from counts()
    if heads:
        yield from counts()


def _lang_keys(langs: pa.Array) -> np.ndarray:
    found = langs.dictionary_encode()
    keys = [int.from_bytes(hashlib.blake2b(name.encode(), digest_size=8).digest(), "little") for name in found.dictionary.to_pylist()]
    return np.array(keys, dtype=np.uint64)[np.array(found.indices)]


def _word_ids(batch: pa.RecordBatch) -> Iterator[tuple]:
    """Words of a batch of ``lang`` and ``text``: document, bytes, and id by language; last, whether each begins a piece."""
    keys = _lang_keys(batch.column("lang"))
    for a, b, data, offsets in text_chunks(batch.column("text")):
        found = words(data, offsets, IN_WORD)
        doc = np.repeat(np.arange(a, b), np.diff(found.first))
        ids = mix(found.hashes ^ keys[doc]) | np.uint64(1)
        piece = np.append(0, np.cumsum(_ENDS_PIECE[data]))[found.starts]
        begins = np.ones(len(ids), dtype=bool)
        begins[1:] = (np.diff(piece) > 0) | (np.diff(doc) > 0)
        yield a, b, data, found, doc, ids, begins


def _word_counts(source: DataFrame) -> DataFrame:
    """Every word by language: ``id``, ``lang``, ``word`` and ``n``."""

    def tables(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        for batch in batches:
            for _, _, data, found, doc, ids, _ in _word_ids(batch):
                unique, at, n = np.unique(ids, return_index=True, return_counts=True)
                raw = LOWER[data].tobytes()
                texts = [raw[x:y] for x, y in zip(found.starts[at].tolist(), found.ends[at].tolist(), strict=True)]
                yield pa.table({"id": unique.view(np.int64), "lang": batch.column("lang").take(pa.array(doc[at])).cast(pa.string()), "word": pa.array(texts, pa.binary()).cast(pa.string()), "n": n})

    counts = source.mapInArrow(lambda batches: _counted(tables(batches)), "id long, lang string, word string, n long")
    return counts.groupBy("id").agg(F.first("lang").alias("lang"), F.first("word").alias("word"), F.sum("n").alias("n"))


class FrequentFilter:
    """Tells tasks which ids may be frequent, from a table of bounded size; no frequent id is missed."""

    def __init__(self, frequent: DataFrame) -> None:
        marks = frequent.selectExpr(f"(id & {FILTER_BITS - 1}) >> 5 AS part", "1 << CAST(id & 31 AS INT) AS mark")
        parts = marks.groupBy("part").agg(F.bit_or("mark").alias("bits")).toArrow()
        bits = np.zeros(FILTER_BITS // 32, dtype=np.int32)
        bits[np.array(parts["part"], dtype=np.int64)] = np.array(parts["bits"])
        self.tables = SharedTables(frequent.sparkSession, {"bits": bits})

    def keep(self, ids: np.ndarray) -> np.ndarray:
        """The ids, with 0 in place of those that are not frequent."""
        bit = (ids & np.uint64(FILTER_BITS - 1)).astype(np.int64)
        return np.where(self.tables.load()["bits"][bit >> 5] >> (bit & 31) & 1, ids, np.uint64(0))


def _occurrences(source: DataFrame, frequent: FrequentFilter) -> DataFrame:
    """Each document's frequent words in order; 0 stands between pieces and for other words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, _, found, _, ids, begins in _word_ids(batch):
                place = np.arange(len(ids)) + np.cumsum(begins)
                spread = np.zeros(len(ids) + int(begins.sum()) + 1, dtype=np.uint64)
                spread[place] = frequent.keep(ids)
                bounds = np.append(np.append(place, len(spread))[found.first[:-1]], len(spread))
                bounds[0] = 0
                yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(spread.view(np.int64)))], ["words"])

    return source.mapInArrow(run, "words array<long>")


def _extended(occurrences: DataFrame, filters: list[FrequentFilter]) -> DataFrame:
    """Count phrases one word longer than those of the last filter, by their first and last part."""

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for words in (batch.column(0)[i:i + _DOCUMENTS] for batch in batches for i in range(0, batch.num_rows, _DOCUMENTS)):
            at = np.array(words.flatten()).view(np.uint64)
            for frequent in filters:
                at = np.where((at[:-1] != 0) & (at[1:] != 0), frequent.keep(_pair(at[:-1], at[1:])), np.uint64(0))
            both = np.flatnonzero((at[:-1] != 0) & (at[1:] != 0))
            yield at[both], at[both + 1]

    counts = occurrences.mapInArrow(lambda batches: _counted_pairs(pairs(batches)), "head long, tail long, n long")
    return counts.groupBy("head", "tail").agg(F.sum("n").alias("n"))


def _with_id(phrases: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            head, tail = (np.array(batch.column(c)).view(np.uint64) for c in ("head", "tail"))
            yield batch.append_column("id", pa.array(_pair(head, tail).view(np.int64)))

    return phrases.mapInArrow(run, "head long, tail long, n long, id long")


def frequent_phrases(docs: DataFrame, lang_column: str = "lang", text_column: str = "text", longest: int = 3, least: int = 10) -> tuple[DataFrame, list[DataFrame]]:
    """Words and phrases that occur at least ``least`` times in a language.

    Returns the number of words of each language (``lang``, ``total``), and for
    each length from 1 to ``longest`` the phrases: ``id``, ``lang``, ``words``,
    ``n``, the counts of their first 1, 2, ... words (``heads``) and last 1, 2,
    ... words (``tails``), and the ids ``head`` and ``tail`` of the phrases
    without the last and the first word.
    """
    source = docs.select(F.coalesce(F.col(lang_column), F.lit("und")).alias("lang"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    counts = stored(_word_counts(source), "word_counts")
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    none = F.lit(None).cast("long")
    level = counts.where(F.col("n") >= least).select(
        "id", "lang", F.array("word").alias("words"), "n", F.array("n").alias("heads"), F.array("n").alias("tails"), none.alias("head"), none.alias("tail"))
    levels = [level]
    occurrences = stored(_occurrences(source, FrequentFilter(level.select("id"))), "occurrences")
    filters: list[FrequentFilter] = []
    for size in range(2, longest + 1):
        if size > 2:
            filters.append(FrequentFilter(level.select("id")))
        found = stored(_with_id(_extended(occurrences, filters).where(F.col("n") >= least)), "phrase_counts")
        first = level.select(F.col("id").alias("head"), "lang", F.col("words").alias("first_words"), F.col("heads").alias("first_heads"))
        rest = level.select(F.col("id").alias("tail"), F.element_at("words", -1).alias("last_word"), F.col("tails").alias("rest_tails"))
        level = stored(found.join(first, "head").join(rest, "tail").select(
            "id", "lang", F.array_append("first_words", F.col("last_word")).alias("words"), "n",
            F.array_append("first_heads", F.col("n")).alias("heads"), F.array_append("rest_tails", F.col("n")).alias("tails"), "head", "tail"), "phrases")
        levels.append(level)
    return totals, levels


def collocations(
    docs: DataFrame, lang_column: str = "lang", text_column: str = "text", longest: int = 3, least: int = 10, most: int = 2000, covered_percent: int = 50,
) -> DataFrame:
    """The ``most`` strongest phrases of 2 to ``longest`` words in each language.

    Words lie between white space, with A-Z in lower case; no phrase reaches
    across a line end or one of ``. , ; : ! ?``.  A phrase of ``a`` occurrences
    is cut in two where a² / (l * r) is least, with the counts ``l`` and ``r``
    of its parts; a millionfold of that, rounded down, is its ``score``.
    Phrases that a longer one covers in ``covered_percent`` of their
    occurrences are left out.  Returns ``lang``, ``rank``, ``phrase``, ``a``,
    ``l``, ``r``, ``n`` (the language's words) and ``score``.

    A null language is ``und``; null and empty texts have no words; repeated
    rows count as often as they occur.  Ties are settled by ``a``, then by the
    phrase's bytes.  An empty table gives an empty result.
    """
    totals, levels = frequent_phrases(docs, lang_column, text_column, longest, least)
    ranked = None
    for size, level in enumerate(levels[1:], 2):
        if size < longest:
            longer = levels[size].select("n", F.explode(F.array("head", "tail")).alias("id"))
            level = level.join(longer.groupBy("id").agg(F.max("n").alias("covered")), "id", "left")
            level = level.where(F.coalesce(100 * F.col("covered") < covered_percent * F.col("n"), F.lit(True)))
        exact = "CAST({} AS DECIMAL(19, 0))".format
        score = f"({exact('n')} * {exact('n')} * 1000000) DIV ({exact('heads[i - 1]')} * {exact(f'tails[{size} - i - 1]')})"
        cuts = F.expr(f"array_min(transform(sequence(1, {size - 1}), i -> struct({score} AS score, i AS first, heads[i - 1] AS l, tails[{size} - i - 1] AS r)))")
        level = level.select("lang", F.array_join("words", " ").alias("phrase"), F.col("n").alias("a"), F.explode(F.array(cuts)).alias("cut"))
        ranked = level if ranked is None else ranked.unionByName(level)
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    best = ranked.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    return best.join(totals, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", F.col("total").alias("n"), "cut.score")
