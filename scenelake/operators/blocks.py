"""Block-table operators.

A raster channel is stored as square blocks of ``profile.block_size`` pixels,
one row per block with its samples row-major in ``values``.  Blocks are the
stored and shuffled form; ``pixel_view`` explodes them into one row per
sample for SQL users.  Exploding is a narrow operation (no shuffle), so
per-raster aggregates over pixels combine map-side.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scenelake.sources.tables import BLOCK_COLUMNS, BLOCK_KEY

PIXEL_KEY = ["raster_id", "channel", "level", "py", "px"]

# Largest sample each integer sample type can hold.
DTYPE_MAX = {"uint8": 255, "uint16": 65535}

# Samples that array code takes at once.
GROUP_SAMPLES = 1 << 17


def channel_select(blocks: DataFrame, channels: Iterable[int] = (1,)) -> DataFrame:
    """Keep blocks of the requested channels (default channel 1 only)."""
    return blocks.where(F.col("channel").isin([int(c) for c in channels])).select(*BLOCK_COLUMNS)


def with_block_size(blocks: DataFrame, headers: DataFrame) -> DataFrame:
    """Attach ``profile`` to blocks of rasters with a readable header."""
    return blocks.join(headers.select("raster_id", "profile"), "raster_id")


def explode_blocks(blocks: DataFrame, block_size: str = "B", keep: Iterable[str] = ()) -> DataFrame:
    """Explode block rows into sample rows ``py, px, dn`` (plus ``k``, the index).

    Sample k of a block sits at row ``block_row * B + k div block_w`` and
    column ``block_col * B + k mod block_w`` of its raster.
    """
    keep = list(keep)
    exploded = blocks.select(
        *[c for c in ("raster_id", "channel", "level", "block_row", "block_col", "block_w", "block_h") if c in blocks.columns],
        F.col(block_size).alias("B"),
        *keep,
        F.posexplode("values").alias("k", "dn"),
    )
    i = (F.col("k") / F.col("block_w")).cast("int")
    j = F.pmod(F.col("k"), F.col("block_w"))
    return exploded.withColumn("py", F.col("block_row") * F.col("B") + i).withColumn(
        "px", F.col("block_col") * F.col("B") + j
    )


def pixel_view(blocks: DataFrame, headers: DataFrame, keep: Iterable[str] = ()) -> DataFrame:
    """One row per sample: ``raster_id, channel, level, py, px, dn``.

    ``blocks`` should already be free of repeated deliveries.  Columns ``keep``
    of ``headers`` are added; they join the blocks, so that no join has to move
    or sort single samples.
    """
    keep = list(keep)
    b = blocks.join(headers.select("raster_id", F.col("profile.block_size").alias("B"), *keep), "raster_id")
    return explode_blocks(b, "B", keep).select(*PIXEL_KEY, "dn", *keep)


def level_dims(profile_col: str = "profile", level: str = "level"):
    """Width and height of an overview level: ceil(n / 2^level)."""
    scale = F.pow(F.lit(2), F.col(level))
    w = F.ceil(F.col(f"{profile_col}.width") / scale).cast("int")
    h = F.ceil(F.col(f"{profile_col}.height") / scale).cast("int")
    return w, h


def positions(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For arrays of these sizes laid end to end, the array and the place in it of each element."""
    sizes = np.asarray(sizes, dtype=np.int64)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    return owner, np.arange(len(owner)) - (np.cumsum(sizes) - sizes)[owner]


def in_groups(sizes: np.ndarray) -> Iterator[slice]:
    """Neighbours that are worked on together: about ``GROUP_SAMPLES`` samples, or one array that has more."""
    group = np.cumsum(sizes, dtype=np.int64) // GROUP_SAMPLES
    edges = [0, *(np.flatnonzero(np.diff(group)) + 1), len(group)] if len(group) else []
    return (slice(int(begin), int(end)) for begin, end in zip(edges, edges[1:], strict=False))


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Put the samples of each block's pieces in order, line by line."""
    for batch in batches:
        parts = batch.column("parts")
        pieces = parts.value_lengths().to_numpy()
        lengths = parts.flatten().field("samples").value_lengths().to_numpy().astype(np.int64)
        sizes = np.bincount(np.repeat(np.arange(len(pieces)), pieces), lengths, len(pieces)).astype(np.int64)
        for group in in_groups(sizes):
            own = parts[group.start:group.stop].flatten()
            owner = np.repeat(np.arange(group.stop - group.start), pieces[group])
            samples = own.field("samples")
            piece, k = positions(samples.value_lengths().to_numpy())
            top, left, width = (own.field(c).to_numpy().astype(np.int64) for c in ("top", "left", "width"))
            order = np.lexsort((left[piece], top[piece] + k // width[piece], owner[piece]))
            bounds = pa.array(np.cumsum([0, *sizes[group]]), pa.int32())
            yield batch.slice(group.start, group.stop - group.start).drop_columns(["parts"]).append_column(
                "values", pa.ListArray.from_arrays(bounds, samples.flatten().take(pa.array(order))))


def retile(blocks: DataFrame, headers: DataFrame, size: int = 128) -> DataFrame:
    """Cut blocks anew into square blocks of ``size``, ragged at right and bottom.

    ``blocks`` should be free of repeats.  Each block is cut along the new edges,
    or stays whole between them, so pieces are shuffled, not samples; NULL
    samples keep their place.
    """
    if size <= 0:
        raise ValueError("block size must be positive")
    held = with_block_size(blocks, headers)
    top, left = (F.col(c) * F.col("profile.block_size") for c in ("block_row", "block_col"))
    width, height = level_dims()
    held = held.select("raster_id", "channel", "level", "block_h", "block_w", "values", top.alias("top"), left.alias("left"), width.alias("width"), height.alias("height"))
    below, right = F.col("top") + F.col("block_h"), F.col("left") + F.col("block_w")

    def piece(row: Column, column: Column) -> Column:
        y, x = F.greatest(F.col("top"), row * size), F.greatest(F.col("left"), column * size)
        h, w = F.least(below, (row + 1) * size) - y, F.least(right, (column + 1) * size) - x
        lines = F.transform(F.sequence(y - F.col("top"), y - F.col("top") + h - 1), lambda i: F.slice("values", i * F.col("block_w") + x - F.col("left") + 1, w))
        whole = (h == F.col("block_h")) & (w == F.col("block_w")) & (F.size("values") <= h * w)
        return F.struct(row.alias("block_row"), column.alias("block_col"), F.struct(
            y.alias("top"), x.alias("left"), w.alias("width"), F.when(whole, F.col("values")).otherwise(F.flatten(lines)).alias("samples")).alias("part"))

    over = lambda first, last: F.sequence(F.floor(first / size).cast("int"), F.floor((last - 1) / size).cast("int"))
    pieces = F.flatten(F.transform(over(F.col("top"), below), lambda row: F.transform(over(F.col("left"), right), lambda column: piece(row, column))))
    cut = held.where("block_h > 0 AND block_w > 0").select("raster_id", "channel", "level", "width", "height", F.inline(pieces))
    whole = cut.groupBy("raster_id", "channel", "level", "block_row", "block_col", "width", "height").agg(F.collect_list("part").alias("parts"))
    shaped = whole.select(
        "raster_id", "channel", "level", "block_row", "block_col",
        F.least(F.lit(size), F.col("height") - F.col("block_row") * size).cast("int").alias("block_h"),
        F.least(F.lit(size), F.col("width") - F.col("block_col") * size).cast("int").alias("block_w"), "parts")
    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in shaped.drop("parts").schema)
    return shaped.mapInArrow(_joined, f"{kinds}, values array<int>")


def block_validation(raw_blocks: DataFrame, headers: DataFrame) -> DataFrame:
    """Blocks with at least one problem, listed in a fixed order.

    Problems are flagged per stored row (a narrow projection), then rows are
    grouped by block key with only counters and flags in the aggregation
    buffer, so sample arrays never enter the shuffle.
    """
    p = headers.select("raster_id", F.col("profile").alias("p"))
    rows = raw_blocks.join(p, "raster_id", "left")
    bsz = F.col("p.block_size")
    exp_h = F.least(bsz, F.col("p.height") - F.col("block_row") * bsz)
    exp_w = F.least(bsz, F.col("p.width") - F.col("block_col") * bsz)
    outside = (
        (F.col("channel") < 1) | (F.col("channel") > F.col("p.channels"))
        | (F.col("block_row") < 0) | (F.col("block_col") < 0)
        | (F.col("block_row") * bsz >= F.col("p.height"))
        | (F.col("block_col") * bsz >= F.col("p.width"))
    )
    bad_shape = (F.col("block_h") != exp_h) | (F.col("block_w") != exp_w)
    bad_length = F.size("values") != F.col("block_h") * F.col("block_w")
    null_sample = F.exists("values", lambda x: x.isNull())
    top = F.when(F.col("p.dtype") == "uint8", F.lit(DTYPE_MAX["uint8"])).when(
        F.col("p.dtype") == "uint16", F.lit(DTYPE_MAX["uint16"])
    )
    out_of_range = F.when(
        top.isNotNull(), F.exists("values", lambda x: (x < 0) | (x > top))
    )

    def flag(c):
        return F.coalesce(c, F.lit(False)).cast("int")

    flagged = rows.select(
        *BLOCK_KEY,
        F.col("p").isNull().cast("int").alias("no_profile"),
        flag(outside).alias("outside_grid"),
        flag(bad_shape).alias("bad_shape"),
        flag(bad_length).alias("bad_length"),
        flag(null_sample).alias("null_sample"),
        flag(out_of_range).alias("out_of_range"),
    )
    checks = ["no_profile", "outside_grid", "bad_shape", "bad_length", "null_sample", "out_of_range"]
    agg = flagged.groupBy(*BLOCK_KEY).agg(
        F.count(F.lit(1)).alias("copies"), *[F.max(c).alias(c) for c in checks]
    )
    problems = F.array_compact(
        F.array(
            F.when(F.col("copies") > 1, F.lit("repeated")),
            *[F.when(F.col(c) == 1, F.lit(c)) for c in checks],
        )
    )
    return agg.select(*BLOCK_KEY, problems.alias("problems")).where(F.size("problems") > 0)


def overview_levels_needed(headers: DataFrame) -> DataFrame:
    """Per raster, how many overview levels its pyramid has."""
    # Level L exists while level L-1 still exceeds one block in a dimension.
    # ceil(n / 2^L) <= B  <=>  n <= B * 2^L, so L = ceil(log2(max(w, h) / B)).
    ratio = F.greatest(F.col("profile.width"), F.col("profile.height")) / F.col("profile.block_size")
    levels = F.when(ratio <= 1, F.lit(0)).otherwise(F.ceil(F.log2(ratio)))
    return headers.select("raster_id", levels.cast("int").alias("levels"))


def _halved(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Make one block of half the resolution from up to four neighbours."""
    keys = ["raster_id", "channel", "level", "block_row", "block_col", "width", "height", "nodata", "size"]
    for batch in batches:
        rows = batch.select(keys).to_pylist()
        shapes, values, missing = [], [np.zeros(0, dtype=np.int32)], [np.zeros(0, dtype=bool)]
        for row, parts in zip(rows, batch.column("parts"), strict=True):
            size, own = row["size"], parts.values
            h, w = (min(size, row[n] - row[b] * size) for n, b in (("height", "block_row"), ("width", "block_col")))
            total, count = np.zeros((2 * size, 2 * size), dtype=np.int64), np.zeros((2 * size, 2 * size), dtype=np.int64)
            for k, (r, c, ph, pw) in enumerate(zip(*(own.field(n).to_pylist() for n in ("block_row", "block_col", "block_h", "block_w")), strict=True)):
                samples = own.field("values")[k].values
                if len(samples) != ph * pw:
                    continue  # as if the block were missing
                data, valid = (np.array(x).reshape(ph, pw)[:size, :size] for x in (samples.fill_null(0), samples.is_valid()))
                ph, pw = data.shape
                if row["nodata"] is not None:
                    valid = valid & (data != row["nodata"])
                at = np.s_[r % 2 * size:r % 2 * size + ph, c % 2 * size:c % 2 * size + pw]
                total[at], count[at] = np.where(valid, data, 0), valid
            total, count = (x.reshape(size, 2, size, 2).sum(axis=(1, 3))[:h, :w].ravel() for x in (total, count))
            mean = np.floor(total / np.maximum(count, 1) + 0.5)
            values.append(np.where(count > 0, mean, row["nodata"] or 0).astype(np.int32))
            missing.append((count == 0) & (row["nodata"] is None))
            shapes.append((h, w))
        bounds = pa.array(np.cumsum([len(v) for v in values]), pa.int32())
        h, w = np.array(shapes, dtype=np.int32).reshape(-1, 2).T
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(c) for c in keys), pa.array(h), pa.array(w), pa.ListArray.from_arrays(bounds, pa.array(np.concatenate(values), mask=np.concatenate(missing)))],
            [*keys, "block_h", "block_w", "values"])


def pyramid(blocks: DataFrame, headers: DataFrame, max_level: int | None = None) -> DataFrame:
    """Blocks of every overview level, each half the resolution of the one before.

    A block of the next level covers four whole blocks, so blocks meet and are
    halved as arrays; no sample is shuffled alone.  Repeated blocks count once;
    blocks off the raster's grid, or without a sample for each pixel, don't count.
    """
    limit = overview_levels_needed(headers).agg(F.max("levels")).first()[0] or 0
    size = F.col("profile.block_size")
    current = blocks.where("level = 0").join(headers.select("raster_id", "profile"), "raster_id").select(
        *BLOCK_COLUMNS, F.col("profile.width").alias("width"), F.col("profile.height").alias("height"), F.col("profile.nodata").alias("nodata"), size.alias("size"))
    current = current.where("block_row >= 0 AND block_col >= 0 AND block_row * size < height AND block_col * size < width")
    out = blocks.select(*BLOCK_COLUMNS).where("false")
    for level in range(1, (limit if max_level is None else min(limit, max_level)) + 1):
        half = lambda c: F.ceil(F.col(c) / 2).cast("int").alias(c)
        up = lambda c: F.floor(F.col(c) / 2).cast("int").alias(c)
        above = current.where("width > size OR height > size").select(
            "raster_id", "channel", F.lit(level).alias("level"), up("block_row"), up("block_col"), half("width"), half("height"), "nodata", "size",
            F.struct("block_row", "block_col", "block_h", "block_w", "values").alias("part"))
        keys = [c for c in above.columns if c != "part"]
        kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in above.select(keys).schema)
        current = above.groupBy(*keys).agg(F.collect_list("part").alias("parts")).mapInArrow(_halved, f"{kinds}, block_h int, block_w int, values array<int>")
        out = out.unionByName(current.select(*BLOCK_COLUMNS))
    return out


def overviews(blocks: DataFrame, headers: DataFrame, max_level: int | None = None, keep: Iterable[str] = ()) -> DataFrame:
    """Overview pyramid cells of every level >= 1, as sample rows.

    Each level halves the previous one (ceil), averaging the covered samples
    that are neither NULL nor the nodata value and rounding half up; a cell
    with none left holds the nodata value (NULL without one).  Levels are
    added while the previous level is wider or taller than one block.
    Columns ``keep`` of ``headers`` are added.
    """
    return pixel_view(pyramid(blocks, headers, max_level), headers, keep)
