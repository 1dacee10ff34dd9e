"""Stored intermediate tables, so that later steps never redo earlier work."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scenelake.plans.workspace import run_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the session's shared folder and return the written table.

    The table cuts the lineage: a lost executor costs only the tasks it was
    running, and every reader of the result sees the same rows.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def computed_once(df: DataFrame, *names: str) -> DataFrame:
    """Fix the values of these columns, so that later filters read them.

    Spark moves a filter below the projection that makes its column, and so
    would compute long expressions again, even once for each array element.
    """
    rest = [F.col(c) for c in df.columns if c not in names]
    fixed = df.select(*rest, F.explode(F.array(F.struct(*names))).alias("_fixed"))
    return fixed.select(*rest, "_fixed.*")
