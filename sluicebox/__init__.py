"""Sluicebox turns a retailer's raw CSV feeds into clean tables, a star schema and KPIs on Apache Spark."""

from sluicebox.plans.pipeline import Pipeline
from sluicebox.plans.star import StoredStar
from sluicebox.sources.landing import CsvFolders, FeedTables
from sluicebox.sources.warehouse import Warehouse

__all__ = ["CsvFolders", "FeedTables", "Pipeline", "StoredStar", "Warehouse"]
__version__ = "0.2.0"
