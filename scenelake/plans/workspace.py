"""Where jobs write: stage tables under a catalog schema, and files under a
shared folder.

Files that executors write (images, stream checkpoints, staged tables) must
live in a folder every node can reach.  The folder is taken from the
session's ``spark.checkpoint.dir`` setting, which a cluster points at shared
storage; a local session may leave it unset and then uses its warehouse.
Each written table takes a fresh sub-folder, so a rerun never meets the files
of an earlier one, and a table that was read keeps its rows when it is replaced.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

DEFAULT_CATALOG = "spark_catalog"
DEFAULT_SCHEMA = "scenelake"
DEFAULT_IMAGE_ROOT = "/dbfs/scenelake"


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for files jobs write."""
    conf = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if conf:
        return conf.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_scenelake_files"


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of job ``name`` under the shared folder."""
    return f"{shared_dir(spark)}/scenelake-runs/{name}-{uuid.uuid4().hex[:12]}"


def image_dir(spark: SparkSession, name: str) -> str:
    """The folder of the images that job ``name`` writes; reruns replace them file by file."""
    return f"{shared_dir(spark)}/scenelake-images/{name}"


def quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def use_namespace(spark: SparkSession, catalog: str = DEFAULT_CATALOG, schema: str = DEFAULT_SCHEMA) -> None:
    """Select the catalog and schema, creating the schema only if it is missing.

    Running it again is harmless and keeps existing tables.
    """
    spark.catalog.setCurrentCatalog(catalog)
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {quote(schema)}")
    spark.catalog.setCurrentDatabase(schema)


def table_name(schema: str, table: str) -> str:
    return f"{quote(schema)}.{quote(table)}"


def register(spark: SparkSession, schema: str, table: str, path: str, columns: StructType) -> None:
    """Let ``schema.table`` name the Parquet rows stored at ``path``.

    An earlier registration is replaced; its files stay.  A table whose files
    belong to the catalog is refused, as dropping it would delete them.
    """
    name = table_name(schema, table)
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {quote(schema)}")
    if spark.catalog.tableExists(name):
        if spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise ValueError(f"{name} is a managed table; drop or rename it first")
        spark.sql(f"DROP TABLE {name}")
    spark.catalog.createTable(name, path=path, source="parquet", schema=columns)


def overwrite_table(df: DataFrame, schema: str, table: str) -> DataFrame:
    """Replace a table's rows and schema with ``df`` and return the stored rows.

    Reading the stored rows back (rather than returning ``df``) means later
    steps never re-run the plan that produced them.
    """
    spark = df.sparkSession
    path = run_dir(spark, f"{schema}-{table}")
    df.write.parquet(path)
    register(spark, schema, table, path, df.schema)
    return spark.read.schema(df.schema).parquet(path)
