"""scenelake: satellite scene catalogs and raster processing as Spark DataFrame jobs.

Pixels are ordinary rows: rasters are tables of pixel blocks, reprojection is a
join, compositing is an aggregation and the display stretch is a column
expression.  Image files exist only at the edges (``scenelake.sources``).
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
