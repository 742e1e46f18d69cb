"""Lazy access to the raw, clean and mart layers of one data folder.

Nothing is computed when a layer is asked for: each property returns DataFrames whose plans
Catalyst optimises together with the query that uses them, so a KPI query scans only the
columns and rows it needs.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from marketlens.settings import DEFAULT, Settings
from marketlens.sources.tables import read_table


class Warehouse:
    def __init__(self, spark: SparkSession, folder: str, settings: Settings = DEFAULT,
                 check_schema: bool = False):
        self.spark = spark
        self.folder = folder
        self.settings = settings
        self._check = check_schema
        self._raw: dict[str, DataFrame] = {}

    def raw(self, name: str) -> DataFrame:
        if name not in self._raw:
            self._raw[name] = read_table(self.spark, self.folder, name, check=self._check)
        return self._raw[name]

    @cached_property
    def clean(self):
        from marketlens.operators.clean import build_clean

        return build_clean(self.raw, self.settings)

    @cached_property
    def mart(self):
        from marketlens.operators.mart import build_mart

        return build_mart(self.clean, self.settings)

    @classmethod
    def of_tables(cls, spark: SparkSession, tables: dict[str, DataFrame], settings: Settings = DEFAULT) -> "Warehouse":
        """A warehouse over raw tables that are already DataFrames, such as those of one delivery."""
        w = cls(spark, "", settings)
        w._raw = dict(tables)
        return w

    @classmethod
    def from_refresh(cls, spark: SparkSession, root: str, settings: Settings = DEFAULT) -> "Warehouse":
        """A warehouse over the layers a full refresh wrote under ``root``: queries read the
        written star schema instead of rebuilding it from the raw tables."""
        from marketlens.operators.clean import CleanLayer
        from marketlens.operators.mart import Mart
        from marketlens.plans.refresh import CLEAN_TABLES
        from marketlens.sources.raw_load import published_folder

        w = cls(spark, published_folder(spark, f"{root}/raw"), settings)
        clean = CleanLayer(None, settings, **{t: spark.read.parquet(f"{root}/clean/{t}") for t in CLEAN_TABLES})
        w.__dict__["clean"] = clean
        w.__dict__["mart"] = Mart(clean, settings, **{t: spark.read.parquet(f"{root}/mart/{t}") for t in Mart.NAMES})
        return w
