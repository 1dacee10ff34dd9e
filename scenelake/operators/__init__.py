"""DataFrame operators: catalogs, rasters, blocks, geometry, composites, statistics, points."""
