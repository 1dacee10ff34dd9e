"""Column functions: names and paths, radiometry, and map projections."""
