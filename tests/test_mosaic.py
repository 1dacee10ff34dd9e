"""The world map against a search through all scenes for each cell, on made-up scenes."""

import datetime as dt
import random

import numpy as np
import pyarrow as pa

from scenelake.functions import projection as proj

BLOCKS = "raster_id string, channel int, level int, block_row int, block_col int, block_h int, block_w int, values array<int>"


def test_outlines_return_to_the_grid():
    x, y = np.array([100000.0, 499999.0, 950000.0]), np.array([3000000.0, 5000000.0, 9000000.0])
    for epsg in (32601, 32760):
        back = proj.grid_coordinates(*proj.geographic_coordinates(x, y, epsg), epsg)
        assert np.allclose(back, (x, y), atol=1e-5)
