"""Lazy access to the raw exports and their conformed forms at one location."""

from __future__ import annotations

from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from settlewise.plans import warehouse as wh
from settlewise.sources.catalog import last_partition, qualified
from settlewise.sources.schemas import VOUCHER_CLICK
from settlewise.sources.tables import read_table


class Inputs:
    """Raw tables read with declared schemas, and the conformed tables built from them.

    Every table is a lazy DataFrame, so each job's plan covers its whole lineage and
    Spark prunes what it does not use. Only the latest days are looked up at once.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location

    def raw(self, name: str) -> DataFrame:
        return read_table(self.spark, self.location, name)

    @cached_property
    def last_posted_day(self) -> date | None:
        """The latest day with a posted statement; None if there is none.

        Reports that end their window there filter by plain dates, which Spark applies at
        the scan. Finding the day reads one column.
        """
        return self.posted_rows.agg(F.max("stat_date")).first()[0]

    @cached_property
    def last_traffic_day(self) -> date | None:
        """The latest day with traffic; None if there is none."""
        return self.raw("traffic_log").agg(F.to_date(F.max("stat_hour"))).first()[0]

    @property
    def last_pay_day(self) -> date | None:
        """The latest pay date where it can be had without reading orders; here, None.

        Reports given None find the last day in the orders themselves.
        """
        return None

    @property
    def posted_rows(self) -> DataFrame:
        return self.raw("shop_metric")

    @property
    def sku_prices(self) -> DataFrame:
        """The SKUs as far as reports need them: price and promotion flag."""
        return self.raw("sku")

    @cached_property
    def shop(self) -> DataFrame:
        return wh.conform_shop(self.raw("shop"))

    @cached_property
    def sku(self) -> DataFrame:
        return wh.conform_sku(self.raw("sku"), self.raw("shop"))

    @cached_property
    def orders(self) -> DataFrame:
        return wh.conform_orders(self.raw("voucher_order"))

    @cached_property
    def clicks(self) -> DataFrame:
        """The click log, which not every source has; repeated deliveries are still in it."""
        return read_table(self.spark, self.location, "voucher_click", VOUCHER_CLICK)

    @cached_property
    def posted(self) -> DataFrame:
        return wh.conform_shop_metric(self.raw("shop_metric"))

    @cached_property
    def traffic(self) -> DataFrame:
        return wh.rollup_traffic(self.raw("traffic_log"))

    @cached_property
    def shop_metric(self) -> DataFrame:
        return wh.build_shop_metric(self.orders, self.shop)


class WarehouseInputs(Inputs):
    """The same inputs read from the tables a nightly rebuild wrote.

    Orders are already one row per order and partitioned by pay date, metrics by
    stat date, so reports skip the version shuffle, and a literal ``as_of``
    window prunes partitions at the scan. Raw tables stay available through
    ``raw`` at ``raw_location``.
    """

    def __init__(self, spark: SparkSession, warehouse: str, raw_location: str | None = None):
        super().__init__(spark, raw_location or warehouse)
        self.warehouse = warehouse

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.warehouse, name)

    @property
    def posted_rows(self) -> DataFrame:
        return self.posted

    @property
    def sku_prices(self) -> DataFrame:
        return self.sku

    @cached_property
    def last_traffic_day(self) -> date | None:
        return self.traffic.agg(F.max("stat_date")).first()[0]

    @cached_property
    def shop(self) -> DataFrame:
        return self.table("shop")

    @cached_property
    def sku(self) -> DataFrame:
        return self.table("sku")

    @cached_property
    def orders(self) -> DataFrame:
        return self.table("order")

    @cached_property
    def posted(self) -> DataFrame:
        return self.table("shop_metric_posted")

    @cached_property
    def traffic(self) -> DataFrame:
        return self.table("traffic_daily")

    @cached_property
    def shop_metric(self) -> DataFrame:
        return self.table("shop_metric")


class CatalogInputs(WarehouseInputs):
    """The same inputs read by name from a namespace of the catalog, and from nothing else.

    The last days come from the tables' partitions, so thirty-day reports open only the files
    of their thirty days.
    """

    def __init__(self, spark: SparkSession, namespace: str):
        super().__init__(spark, namespace)

    def table(self, name: str) -> DataFrame:
        return self.spark.table(qualified(self.warehouse, name))

    def raw(self, name: str) -> DataFrame:
        raise LookupError(f"stored warehouses hold no raw exports: {name}")

    def _last_day(self, name: str) -> date | None:
        found = last_partition(self.spark, qualified(self.warehouse, name))
        return found and date.fromisoformat(found)

    @cached_property
    def last_pay_day(self) -> date | None:
        return self._last_day("order")

    @cached_property
    def last_posted_day(self) -> date | None:
        return self._last_day("shop_metric_posted")

    @cached_property
    def last_traffic_day(self) -> date | None:
        return self._last_day("traffic_daily")
