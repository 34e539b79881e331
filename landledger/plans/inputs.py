"""The input tables of one data set and the derived tables most queries start from.

Every derived table is a lazy DataFrame over the raw inputs, so each query's
plan reaches back to the Parquet scans and Catalyst prunes what it does not
use. Jobs that persist results (``landledger.plans.jobs``) write these same
DataFrames to tables.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from landledger.plans.workspace import checkpoint_dir
from landledger.operators.history import collapse_entities, collapse_spells
from landledger.operators.panel import snapshot_panel
from landledger.sources.tables import read_table


class Inputs:
    """Named input tables in one folder (``<folder>/<name>.parquet``)."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    @cached_property
    def manifests(self) -> DataFrame:
        return self.table("manifests")

    @cached_property
    def layouts(self) -> DataFrame:
        return self.table("layouts")

    @cached_property
    def snapshot_lines(self) -> DataFrame:
        return self.table("snapshot_lines")

    @cached_property
    def sales_lines(self) -> DataFrame:
        return self.table("sales_lines")

    @cached_property
    def parcels(self) -> DataFrame:
        return self.table("parcels")

    @cached_property
    def geocodes(self) -> DataFrame:
        return self.table("geocodes")

    @cached_property
    def geocode_cache(self) -> DataFrame:
        return self.table("geocode_cache")

    @cached_property
    def address_points(self) -> DataFrame:
        return self.table("address_points")

    @cached_property
    def delivered_files(self) -> DataFrame:
        return self.table("delivered_files")

    def shared(self, name: str, build) -> DataFrame:
        """A DataFrame that several branches of one plan read, materialised once.

        Branches that prune different columns cannot reuse each other's
        shuffles, so without this the lines would be parsed once per branch.
        The result is written with a reliable checkpoint to the session's
        shared checkpoint folder (lineage is cut, and a lost executor does not
        lose it).
        """
        key = f"_shared_{name}"
        if key not in self.__dict__:
            checkpoint_dir(self.spark)
            self.__dict__[key] = build().checkpoint(eager=True)
        return self.__dict__[key]

    def panel(self, lineage: bool = False) -> DataFrame:
        """The typed panel; built once per ``Inputs`` so every use shares one plan."""
        key = "_panel_lineage" if lineage else "_panel"
        if key not in self.__dict__:
            self.__dict__[key] = snapshot_panel(self.manifests, self.layouts, self.snapshot_lines, lineage=lineage)
        return self.__dict__[key]

    def unique_addresses(self) -> DataFrame:
        if "_unique" not in self.__dict__:
            self.__dict__["_unique"] = collapse_entities(self.panel())
        return self.__dict__["_unique"]

    def spells(self) -> DataFrame:
        if "_spells" not in self.__dict__:
            self.__dict__["_spells"] = collapse_spells(self.panel())
        return self.__dict__["_spells"]

    def sales(self) -> DataFrame:
        """Typed sales rows of every manifest-listed export."""
        if "_sales" not in self.__dict__:
            from landledger.operators.sales import load_sales
            self.__dict__["_sales"] = load_sales(self.manifests, self.layouts, self.sales_lines)
        return self.__dict__["_sales"]


def main_city_addresses(addresses: DataFrame, city: str) -> DataFrame:
    """Collapsed addresses of one city (case and padding ignored), PO boxes left out."""
    from pyspark.sql import functions as F
    return addresses.filter((F.trim(F.col("street_name")) != "PO BOX") & (F.upper(F.trim(F.col("city_name"))) == city))
