"""Inventory analytics on Spark.

From a ledger of sales lines the library classifies items by revenue
contribution (ABC) and demand stability (XYZ), forecasts next month's
demand (naive, moving average or Holt), computes safety stock and total
need, ingests uploaded CSV and workbook files, and keeps a queryable
history of saved runs.  Every step is a DataFrame transformation, so the
same code runs on a laptop and on a cluster.
"""

from shelfcast.config import ScenarioConfig

__all__ = ["ScenarioConfig"]
__version__ = "0.1.0"
