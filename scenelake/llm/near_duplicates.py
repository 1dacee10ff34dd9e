"""Near-duplicate documents: MinHash bands propose, full shingle sets decide."""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scenelake.llm.components import connected_components
from scenelake.llm.tables import stored
from scenelake.llm.word_hash import mix, shingle_sets, text_chunks

ROWS_PER_BAND = 5
#: Shingles that one side of a comparison task holds, besides its last document.
BLOCK_SHINGLES = 400_000
_SLICE = 1 << 15


def band_count(percent: int, miss: float = 1e-6) -> int:
    """Bands that overlook a pair of exactly this similarity with chance ``miss``."""
    return math.ceil(math.log(miss) / math.log(1 - (percent / 100) ** ROWS_PER_BAND))


def _band_keys(sets: list[np.ndarray], bands: int) -> np.ndarray:
    """One key per set and band, from the minima of universal hash functions."""
    rng = np.random.default_rng(2024)
    factors = rng.integers(1, 1 << 63, (bands, ROWS_PER_BAND), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    shifts = rng.integers(0, 1 << 63, (bands, ROWS_PER_BAND), dtype=np.uint64)
    sizes = np.array([len(s) for s in sets])
    keys = np.zeros((len(sets), bands), dtype=np.uint64)
    rows = np.flatnonzero(sizes)
    cuts = np.unique(np.append(np.searchsorted(np.cumsum(sizes[rows]), np.arange(0, sizes.sum(), _SLICE)), len(rows)))
    for a, b in zip(cuts[:-1], cuts[1:], strict=True):  # slices that stay in the processor's cache
        part = rows[a:b]
        flat = np.concatenate([sets[i] for i in part])
        begins = np.concatenate([[0], np.cumsum(sizes[part])[:-1]])
        for band in range(bands):
            key = np.full(len(part), band, dtype=np.uint64)
            for factor, shift in zip(factors[band], shifts[band], strict=True):
                key = mix(key ^ np.minimum.reduceat(flat * factor + shift, begins))
            keys[part, band] = key
    return keys


def signatures(docs: DataFrame, id_column: str, text_column: str, shingle: int, bands: int) -> DataFrame:
    """Per document: ``id``, ``n_shingles``, a digest of the whole set, and its band keys."""
    source = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    schema = f"id {source.schema['id'].dataType.simpleString()}, n_shingles long, set_key binary, bands array<long>"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, data, offsets in text_chunks(batch.column("text")):
                sets = shingle_sets(data, offsets, shingle)
                keys = _band_keys(sets, bands).view(np.int64)
                digests = [hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets]
                bounds = np.arange(0, keys.size + 1, bands, dtype=np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id")[a:b], pa.array([len(s) for s in sets], pa.int64()), pa.array(digests, pa.binary()),
                     pa.ListArray.from_arrays(pa.array(bounds), pa.array(keys.ravel()))],
                    ["id", "n_shingles", "set_key", "bands"])

    return source.mapInArrow(run, schema)


def _alike(common: np.ndarray, sizes: np.ndarray, percent: int) -> np.ndarray:
    return 100 * common >= percent * (sizes - common)


def _confirm_pairs(pairs: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Keep pairs ``u, v`` whose texts ``a`` and ``b`` have similar enough sets."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left = [s for *_, data, offsets in text_chunks(batch.column("a")) for s in shingle_sets(data, offsets, shingle)]
            right = [s for *_, data, offsets in text_chunks(batch.column("b")) for s in shingle_sets(data, offsets, shingle)]
            common = np.array([len(np.intersect1d(x, y, assume_unique=True)) for x, y in zip(left, right, strict=True)], dtype=np.int64)
            sizes = np.array([len(x) + len(y) for x, y in zip(left, right, strict=True)], dtype=np.int64)
            yield batch.select(["u", "v"]).filter(pa.array(_alike(common, sizes, percent)))

    return pairs.select("u", "v", "a", "b").mapInArrow(run, pairs.select("u", "v").schema)


def _links_between(sets: list[np.ndarray], component: np.ndarray, left: np.ndarray, right: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that join components, found by comparing every left with every right set."""
    _, flat = np.unique(np.concatenate(sets), return_inverse=True)
    sizes = np.array([len(s) for s in sets])
    ends = np.cumsum(sizes)
    of_right = np.concatenate([flat[ends[i] - sizes[i]:ends[i]] for i in right])
    begins = np.concatenate([[0], np.cumsum(sizes[right])[:-1]])
    marked = np.zeros(flat.max() + 1, dtype=np.int64)
    links = []
    for i in left:
        if (component[right] == component[i]).all():
            continue
        own = flat[ends[i] - sizes[i]:ends[i]]
        marked[own] = 1
        common = np.add.reduceat(marked[of_right], begins)
        marked[own] = 0
        for j in right[_alike(common, sizes[right] + sizes[i], percent)]:
            if component[j] != component[i]:
                links.append((i, j))
                component[component == component[j]] = component[i]
    return links


def _confirm_blocks(rows: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Compare the documents of two blocks of one bucket, all against all."""

    def run(group: pd.DataFrame) -> pd.DataFrame:
        group = group.drop_duplicates(["id", "block"])
        sets = [s for *_, data, offsets in text_chunks(pa.array(group["text"], pa.large_string())) for s in shingle_sets(data, offsets, shingle)]
        block, ids = group["block"].to_numpy(), group["id"].to_numpy()
        component = np.unique(group["component"].to_numpy(), return_inverse=True)[1]
        links = _links_between(sets, component, np.flatnonzero(block == block.min()), np.flatnonzero(block == block.max()), percent)
        return pd.DataFrame({"u": [ids[i] for i, _ in links], "v": [ids[j] for _, j in links]})

    kind = rows.schema["id"].dataType.simpleString()
    return rows.groupBy("bucket", "low", "high").applyInPandas(run, f"u {kind}, v {kind}")


def _remaining_blocks(members: DataFrame, component: DataFrame, percent: int) -> DataFrame:
    """Members of buckets that still hold several components, dealt into pairs of blocks.

    A bucket's documents are laid out by set size and cut into blocks of
    bounded size; two blocks meet only if their sizes allow the similarity.
    """
    rows = members.where("id <> hub").join(component.select(F.col("node").alias("id"), "component"), "id", "left")
    rows = rows.withColumn("component", F.coalesce("component", "id"))
    split = rows.groupBy("bucket").agg(F.min("component").alias("a"), F.max("component").alias("b")).where("a <> b")
    rows = rows.join(split.select("bucket"), "bucket")
    by_size = Window.partitionBy("bucket").orderBy("n_shingles", "id").rowsBetween(Window.unboundedPreceding, -1)
    rows = stored(rows.withColumn("block", F.floor(F.coalesce(F.sum("n_shingles").over(by_size), F.lit(0)) / BLOCK_SHINGLES)), "blocks")
    blocks = rows.groupBy("bucket", "block").agg(F.min("n_shingles").alias("least"), F.max("n_shingles").alias("most"))
    low = blocks.select("bucket", F.col("block").alias("low"), F.col("most").alias("low_most"))
    high = blocks.select("bucket", F.col("block").alias("high"), F.col("least").alias("high_least"))
    pairs = low.join(high, "bucket").where((F.col("low") <= F.col("high")) & (100 * F.col("low_most") >= percent * F.col("high_least")))
    sides = pairs.select("bucket", "low", "high", F.explode(F.array_distinct(F.array("low", "high"))).alias("block"))
    return sides.join(rows, ["bucket", "block"])


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets overlap by at least ``percent`` of their union.

    Returns one row for each input row: ``id``, ``n_shingles`` and
    ``component``, the smallest id that can be reached over links.  Documents
    without words, and rows without an id, are linked with nothing.  Rows that
    share an id are one document.  An empty table gives an empty result.

    Documents with equal sets become one before any comparison, so groups of
    copies cost one document each.  Every band bucket is first compared with
    its smallest member; what is left unlinked in it is then compared in
    blocks, so no link between two documents of a bucket is lost.
    """
    bands = band_count(percent)
    signed = stored(signatures(docs, id_column, text_column, shingle, bands), "signatures")
    sets = signed.where("id IS NOT NULL AND n_shingles > 0").groupBy("set_key").agg(
        F.min("id").alias("id"), F.first("n_shingles").alias("n_shingles"), F.first("bands").alias("bands"))
    sets = stored(sets, "sets")
    keys = sets.select("id", "n_shingles", F.explode("bands").alias("bucket"))
    hubs = keys.groupBy("bucket").agg(F.min("id").alias("hub"), F.min_by("n_shingles", "id").alias("hub_size"), F.count("*").alias("n")).where("n > 1").drop("n")
    members = stored(keys.join(hubs, "bucket"), "members")

    wanted = members.select("id").distinct()
    first_text = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).join(wanted, "id")
    texts = stored(first_text.dropDuplicates(["id"]), "texts")
    close = (100 * F.least("n_shingles", "hub_size") >= percent * F.greatest("n_shingles", "hub_size")) & (F.col("id") != F.col("hub"))
    pairs = members.where(close).select(F.col("hub").alias("u"), F.col("id").alias("v")).distinct()
    pairs = pairs.join(texts.select(F.col("id").alias("v"), F.col("text").alias("b")), "v").join(
        texts.select(F.col("id").alias("u"), F.col("text").alias("a")), "u")
    links = stored(_confirm_pairs(pairs, shingle, percent), "confirmed")

    component = connected_components(links)
    blocks = _remaining_blocks(members, component, percent).join(texts, "id")
    more = stored(_confirm_blocks(blocks, shingle, percent), "confirmed")
    component = connected_components(more.unionByName(component.select(F.col("node").alias("u"), F.col("component").alias("v"))))

    named = signed.join(sets.select("set_key", F.col("id").alias("first_id")), "set_key", "left")
    named = named.join(component.withColumnRenamed("node", "first_id"), "first_id", "left")
    return named.select("id", "n_shingles", F.coalesce("component", "first_id", "id").alias("component"))
