"""Jobs that maintain stored tables: the star schema, its cuboids, and the bar tables."""

from barcube.warehouse.load import LoadReport
from barcube.warehouse.star import Warehouse

__all__ = ["LoadReport", "Warehouse"]
