"""Whitened embeddings: uncorrelated components of equal variance.

Spark sums up the covariance, a matrix of the vectors' dimensions alone.  Its
leading eigenvectors come from contour integration, and every vector is then
projected where it lies.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scenelake.llm.eigen_interval import largest_eigenpairs
from scenelake.llm.tables import stored

_ROWS = 4096  # whose numbers are in memory at once


def _vectors(batch: pa.RecordBatch, size: int) -> Iterator[tuple[int, np.ndarray]]:
    """Slices of the column ``x`` as matrices, with their first row."""
    for a in range(0, batch.num_rows, _ROWS):
        yield a, np.array(batch.column("x")[a:a + _ROWS].flatten()).reshape(-1, size)


def _summed(vectors: DataFrame, size: int, kind: str, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Add up ``part`` of all slices of the vectors, in the tasks and then by place."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for _, x in _vectors(batch, size):
                own = part(x).ravel()
                total = own if total is None else total + own
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["place", "value"])

    sums = vectors.mapInArrow(run, f"place long, value {kind}").groupBy("place").agg(F.sum("value").alias("value")).toArrow()
    out = np.zeros(len(sums), dtype=np.int64 if kind == "long" else np.float64)
    out[np.array(sums["place"])] = np.array(sums["value"])
    return out


def whiten(embeddings: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", components: int = 4, steps: int = 256) -> DataFrame:
    """Project vectors on the leading eigenvectors of their covariance, scaled to unit variance.

    Entries are first rounded down to whole ``steps``-ths.  The covariance is
    that of the distinct rounded vectors, so copies don't weigh more.  Returns
    for each vector and component: ``id``, ``component`` (from 1, by falling
    variance), ``n`` (distinct vectors), ``deviation`` (the sum over dimensions
    of (n * x - sum)², null beyond 64 bits), ``whitened``, ``explained`` (share
    of all variance) and ``identity_error``, the largest difference between the
    covariance of all ``whitened`` values and the identity.

    Rows whose vector is null, empty or holds a null, NaN or infinite entry are
    dropped, as are those of another length than most vectors have (of equally
    common lengths, the largest counts).  Components without variance are left
    out, so equal vectors alone, or an empty table, give an empty result.
    """
    entries = F.col(vector_column).cast("array<double>")
    finite = F.forall(entries, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)))  # NaN is greater than infinity
    rows = embeddings.where(finite & (F.size(entries) > 0)).select(
        F.col(id_column).alias("id"), F.transform(entries, lambda c: F.floor(c * steps)).alias("x"))
    lengths = [tuple(r) for r in rows.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).limit(1).collect()]
    size = lengths[0][0] if lengths else 1
    rows = rows.where(F.size("x") == size)

    fit = stored(rows.select("x").distinct(), "distinct_vectors")
    n = fit.count()
    total = _summed(fit, size, "long", lambda x: x.sum(axis=0)) if n else np.zeros(size, dtype=np.int64)
    mean = total / max(n, 1)

    def products(x: np.ndarray) -> np.ndarray:
        return (x - mean).T @ (x - mean)

    covariance = _summed(fit, size, "double", products).reshape(size, size) / n if n else np.zeros((size, size))
    values, axes = largest_eigenpairs((covariance + covariance.T) / 2, components)
    values, axes = values[:components], axes[:, :components]
    axes = axes * np.sign(axes[np.abs(axes).argmax(axis=0), np.arange(axes.shape[1])])
    scaled = axes / np.sqrt(values)
    explained = values / np.trace(covariance) if len(values) else values
    width = len(values)

    def whitened_products(x: np.ndarray) -> np.ndarray:
        return ((x - mean) @ scaled).T @ ((x - mean) @ scaled)

    error = float(np.abs(_summed(fit, size, "double", whitened_products).reshape(width, width) / n - np.eye(width)).max()) if width else 0.0

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches if width else ():
            for a, x in _vectors(batch, size):
                far = n * x - total
                deviation, rough = (far * far).sum(axis=1), (far.astype(float) ** 2).sum(axis=1)
                each = np.repeat(np.arange(len(x)), width)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id")[a:a + _ROWS].take(pa.array(each)), pa.array(np.tile(np.arange(1, width + 1, dtype=np.int32), len(x))), pa.array(np.full(len(each), n)),
                     pa.array(deviation[each], mask=(rough >= 2.0**63)[each]), pa.array(((x - mean) @ scaled).ravel()), pa.array(np.tile(explained, len(x))), pa.array(np.full(len(each), error))],
                    ["id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, component int, n long, deviation long, whitened double, explained double, identity_error double")
