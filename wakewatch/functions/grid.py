"""Grid cells for position reports.

The tracking grid splits the sea into cells of 0.0054 degrees of longitude by 0.00525 degrees of latitude,
counted from an origin at 9.713331 W, 50.887634 N.  Rows of the grid are 1666 cells wide.  The column index
uses the absolute longitude, so east longitudes mirror onto west ones, and nothing is bounds-checked: the
"not available" position (181, 91) gets a negative id.  Cell ids are plain equi-join keys, which is what
lets port and protected-area membership run as broadcast or shuffle hash joins instead of distance tests.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Origin, cell size and row width of the tracking grid (degrees; cells per row).
ORIGIN_LON = 9.713331
ORIGIN_LAT = 50.887634
CELL_LON = 0.0054
CELL_LAT = 0.00525
ROW_WIDTH = 1666

_INT_MIN = -(2**31)
_INT_MAX = 2**31 - 1
# Beyond this magnitude a cell index cannot be turned into an int id, so the id is null.
_SAFE_INDEX = 1.0e12


@dataclass(frozen=True)
class Grid:
    """A regular lon/lat grid; the default is the tracking grid described in the module docstring.

    With `mirrored=False` longitudes keep their sign, so that cells east and west of Greenwich differ; choose an origin
    and a width that hold the whole sea.
    """

    origin_lon: float = ORIGIN_LON
    origin_lat: float = ORIGIN_LAT
    cell_lon: float = CELL_LON
    cell_lat: float = CELL_LAT
    width: int = ROW_WIDTH
    mirrored: bool = True

    def place(self, lon: Column, lat: Column) -> tuple[Column, Column]:
        """Column and row of a position in the grid, with fractions."""
        west = F.abs(lon) if self.mirrored else -lon
        return (F.lit(self.origin_lon) - west) / F.lit(self.cell_lon), (F.lit(self.origin_lat) - lat) / F.lit(self.cell_lat)

    def cell(self, lon: Column | str, lat: Column | str) -> Column:
        """Integer cell id of a (lon, lat) pair, or null when it does not fit an int."""
        lon = F.col(lon) if isinstance(lon, str) else lon
        lat = F.col(lat) if isinstance(lat, str) else lat
        x, y = self.place(lon, lat)
        safe = (F.abs(x) < _SAFE_INDEX) & (F.abs(y) < _SAFE_INDEX)
        gid = F.floor(x) + F.lit(self.width) * F.floor(y)
        return (
            F.when(safe & gid.between(_INT_MIN, _INT_MAX), gid.cast("int"))
            .otherwise(F.lit(None).cast("int"))
        )


DEFAULT_GRID = Grid()


def grid_id(lon: Column | str = "lon", lat: Column | str = "lat", grid: Grid = DEFAULT_GRID) -> Column:
    """Cell id of the tracking grid (see module docstring)."""
    return grid.cell(lon, lat)
