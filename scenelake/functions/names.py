"""Column functions over file names and paths.

Everything here is a built-in Spark expression, so it runs inside whole-stage
code generation and is pushed through projections by Catalyst.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A scene band file name: TILE_YYYYMMDDTHHMMSS_BAND_RES and an extension, by default ".jp2".  Tile and band are
# upper-case ASCII letters and digits, the resolution is digits then m or M, the
# extension is lower case.  One line feed after the extension is tolerated; \z (not $)
# anchors the true end so no other trailing character is accepted.
SCENE_NAME = r"^([A-Z0-9]+)_([0-9]{8}T[0-9]{6})_([A-Z0-9]+)_([0-9]+[mM])"


def scene_name_pattern(extension: str = "jp2") -> str:
    return rf"{SCENE_NAME}\.{extension}\n?\z"


SCENE_NAME_PATTERN = scene_name_pattern()

# The constant CRS tag that the catalog stages attach to every matching name.
DEFAULT_CRS_TAG = "EPSG:32632"

# A Sentinel-2 / MGRS tile id: T, UTM zone 01-60, latitude band C-X without I
# and O, then two grid letters.  Bands N and later lie north of the equator.
TILE_ID_PATTERN = r"^T([0-9]{2})([C-HJ-NP-X])[A-Z]{2}\z"


def _lit(value) -> Column:
    return value if isinstance(value, Column) else F.lit(value)


def matches_scene_name(name: Column) -> Column:
    """True when ``name`` is a scene band file name; NULL for a NULL name."""
    return name.rlike(SCENE_NAME_PATTERN)


def sensing_time(stamp: Column) -> Column:
    """Parse a compact ``YYYYMMDDTHHMMSS`` stamp as wall-clock time.

    Returns NULL for anything that is not a real date-time: month 00 or 13,
    30 February, hour 24, minute or second 60.  Spark would roll second 60
    into the next minute, so the fields are range-checked first.
    """
    year = F.substring(stamp, 1, 4).try_cast("int")
    month = F.substring(stamp, 5, 2).try_cast("int")
    day = F.substring(stamp, 7, 2).try_cast("int")
    hour = F.substring(stamp, 10, 2).try_cast("int")
    minute = F.substring(stamp, 12, 2).try_cast("int")
    second = F.substring(stamp, 14, 2).try_cast("int")
    in_range = (
        (year >= 1) & month.between(1, 12) & day.between(1, 31)
        & (hour < 24) & (minute < 60) & (second < 60)
    )
    return F.when(
        in_range,
        F.try_make_timestamp_ntz(year, month, day, hour, minute, second.cast("decimal(16,6)")),
    )


def scene_fields(name: Column, crs_tag: str | Column = DEFAULT_CRS_TAG, extension: str = "jp2") -> Column:
    """Parse a file name into ``struct<tile, timestamp, band, resolution, crs>``.

    A name that is not a scene band file name (or is NULL) gives a struct of
    five NULLs, never a NULL struct, so ``select("meta.*")`` always works.
    A matching name with an impossible date keeps its other four fields.
    """
    pattern = scene_name_pattern(extension)
    ok = F.coalesce(name.rlike(pattern), F.lit(False))

    def part(idx: int) -> Column:
        return F.when(ok, F.regexp_extract(name, pattern, idx))

    return F.struct(
        part(1).alias("tile"),
        F.when(ok, sensing_time(F.regexp_extract(name, pattern, 2))).alias("timestamp"),
        part(3).alias("band"),
        part(4).alias("resolution"),
        F.when(ok, _lit(crs_tag)).cast("string").alias("crs"),
    )


def tile_epsg(tile: Column) -> Column:
    """UTM EPSG code implied by a tile id (326zz north, 327zz south), else NULL."""
    ok = F.coalesce(tile.rlike(TILE_ID_PATTERN), F.lit(False))
    zone = F.regexp_extract(tile, TILE_ID_PATTERN, 1).try_cast("int")
    band = F.regexp_extract(tile, TILE_ID_PATTERN, 2)
    north = band >= F.lit("N")
    return F.when(
        ok & zone.between(1, 60),
        F.when(north, 32600 + zone).otherwise(32700 + zone),
    ).try_cast("int")


def epsg_tag(epsg: Column) -> Column:
    """Render an EPSG code as ``EPSG:<code>``; NULL stays NULL."""
    return F.concat(F.lit("EPSG:"), epsg.cast("string"))


def path_join(prefix: Column, name: Column) -> Column:
    """``prefix/name`` with nothing trimmed; NULL when either part is NULL."""
    return F.concat(prefix, F.lit("/"), name)


def base_name(path: Column) -> Column:
    """Last ``/``-separated segment of a path (the whole text when it has none)."""
    return F.substring_index(path, "/", -1)


def directory(path: Column) -> Column:
    """A path without its last segment; empty if it has only one."""
    return F.regexp_replace(path, r"/?[^/]*\z", "")


# The last extension of a base name: a dot that is not the first character,
# followed by at least one non-dot character up to the end of the text.
_LAST_EXTENSION = r"(?<=[\s\S])\.[^.]+\z"


def with_suffix(name: Column, suffix: str = ".tif") -> Column:
    """Replace the last extension of the base name of ``name`` by ``suffix``.

    A base name with no extension (no dot, a leading dot only, or a trailing
    dot) gets ``suffix`` appended.  Case is kept.
    """
    stem = F.regexp_replace(base_name(name), _LAST_EXTENSION, "")
    return F.concat(stem, F.lit(suffix))


def mount_path(prefix: Column, scheme: str = "dbfs:", mount: str = "/dbfs") -> Column:
    """Turn a storage URI into its mounted directory path.

    Every occurrence of ``scheme`` is replaced by ``mount``, case-sensitively;
    other prefixes are returned unchanged.
    """
    return F.replace(prefix, F.lit(scheme), F.lit(mount))


def compact_stamp(ts: Column) -> Column:
    """Format a timestamp as ``YYYYMMDDTHHMMSS``."""
    return F.date_format(ts, "yyyyMMdd'T'HHmmss")


def resolution_metres(resolution: Column) -> Column:
    """Leading number of metres of a resolution text such as ``60m``."""
    return F.regexp_extract(resolution, r"^([0-9]+)", 1).try_cast("long")
