"""The warehouse as a set of lazily opened DataFrames.

A warehouse folder holds one Parquet dataset per table, named after the table. Opening it reads
nothing; each table is read on first use, so a query touching two tables lists only those two.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ..functions import calendar as cal


class Warehouse:
    """Tables of one warehouse version plus the generated calendar."""

    def __init__(
        self,
        spark: SparkSession,
        path: str | None = None,
        tables: dict[str, DataFrame] | None = None,
        calendar_start: dt.date = cal.DEFAULT_START,
        calendar_end: dt.date = cal.DEFAULT_END,
    ):
        self.spark = spark
        self.path = path.rstrip("/") if path else None
        self._tables: dict[str, DataFrame] = dict(tables or {})
        self.calendar_start = calendar_start
        self.calendar_end = calendar_end

    @classmethod
    def open(cls, spark: SparkSession, path: str, **kwargs) -> "Warehouse":
        return cls(spark, path=path, **kwargs)

    def table(self, name: str) -> DataFrame:
        if name not in self._tables:
            if self.path is None:
                raise KeyError(f"table {name} is not part of this warehouse")
            self._tables[name] = self.spark.read.parquet(f"{self.path}/{name}.parquet")
        return self._tables[name]

    def with_tables(self, **tables: DataFrame) -> "Warehouse":
        """A copy of this warehouse with some tables replaced."""
        other = Warehouse(self.spark, self.path, {**self._tables, **tables}, self.calendar_start, self.calendar_end)
        if "calendar" in self.__dict__ and "calendar" not in tables:
            other.__dict__["calendar"] = self.__dict__["calendar"]
        return other

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith(("dim_", "fact_", "ops_")) or name in ("yard_commands", "maintenance_requests"):
            return self.table(name)
        raise AttributeError(name)

    def mart(self, name: str) -> DataFrame:
        """A staging table or mart: the materialised one when this warehouse carries it, else computed."""
        if name not in self._tables:
            from ..operators import marts, staging

            builders = {**marts.MARTS, "stg_port_calls": staging.stg_port_calls,
                        "stg_cargo_movements": staging.stg_cargo_movements}
            self._tables[name] = builders[name](self)
        return self._tables[name]

    @cached_property
    def calendar(self) -> DataFrame:
        """The calendar dimension (``calendar_dim_date``) of the warehouse's date range."""
        return cal.dim_date(self.spark, self.calendar_start, self.calendar_end)

    def register_views(self, include_marts: bool = True) -> list[str]:
        """Expose the tables, the calendar and (optionally) staging and marts as temporary views.

        Views stay lazy: a mart view is planned again on every query that reads it, so ad-hoc SQL
        and BI tools always see the current tables. Returns the registered view names.
        """
        names = []
        tables = ["dim_port", "dim_terminal", "dim_ship_size_class", "dim_vessel", "dim_carrier", "dim_route",
                  "dim_cargo_type", "fact_port_calls", "fact_cargo_movements", "ops_yard_block", "yard_commands",
                  "maintenance_requests"]
        for name in tables:
            try:
                df = self.table(name)
            except Exception as err:  # a warehouse without yard tables still exposes the rest
                if "PATH_NOT_FOUND" in str(err) or isinstance(err, KeyError):
                    continue
                raise
            df.createOrReplaceTempView(name)
            names.append(name)
        self.calendar.createOrReplaceTempView("calendar_dim_date")
        names.append("calendar_dim_date")
        if include_marts:
            from ..operators import marts

            for name in ["stg_port_calls", "stg_cargo_movements", *marts.MARTS]:
                self.mart(name).createOrReplaceTempView(name)
                names.append(name)
        return names

