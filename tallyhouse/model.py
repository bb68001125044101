"""The sales model as DataFrames, and the joins between its tables."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tallyhouse import schema
from tallyhouse.functions.money import line_amount
from tallyhouse.operators.joins import keys_to_broadcast, lookup_join, split_lookup_join
from tallyhouse.operators.partitions import fits_broadcast
from tallyhouse.schema import Table
from tallyhouse.sources.warehouse import Snapshot, Warehouse


class SalesModel:
    """The tables of one retailer. Each is opened lazily, so a job requires only the tables it reads."""

    def __init__(self, open_table: Callable[[Table], DataFrame]):
        self.table: Callable[[Table], DataFrame] = cache(open_table)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> SalesModel:
        """Open the model from a warehouse or a directory of plain `<table name>.parquet` datasets."""
        snapshot = Warehouse(spark, path).snapshot()
        if snapshot.version:
            return cls.from_warehouse(snapshot)
        return cls(
            lambda table: spark.read.schema(table.schema).parquet(
                f"{path}/{table.name}.parquet"
            )
        )

    @classmethod
    def from_warehouse(cls, source: Warehouse | Snapshot) -> SalesModel:
        """Open the model from a warehouse, reading all tables from the same snapshot."""
        snapshot = source.snapshot() if isinstance(source, Warehouse) else source
        return cls(lambda table: snapshot.read(table.name))

    @property
    def regions(self) -> DataFrame:
        return self.table(schema.REGION)

    @property
    def countries(self) -> DataFrame:
        return self.table(schema.COUNTRY)

    @property
    def customers(self) -> DataFrame:
        return self.table(schema.CUSTOMER)

    @property
    def categories(self) -> DataFrame:
        return self.table(schema.CATEGORY)

    @property
    def products(self) -> DataFrame:
        return self.table(schema.PRODUCT)

    @property
    def lines(self) -> DataFrame:
        return self.table(schema.ORDER_DETAIL)

    def follow(
        self,
        df: DataFrame,
        parent: Table,
        *columns: str,
        how: str = "inner",
        hot_in: DataFrame | None = None,
    ) -> DataFrame:
        """Join to a parent table on its key to add `columns`. By default, unmatched rows are dropped.

        `hot_in` is the source table of `df`, which `lookup_join` checks for hot keys that need salting.
        """
        return lookup_join(
            df, self.table(parent).select(parent.key, *columns), parent.key, how, hot_in
        )

    def with_amount(
        self,
        df: DataFrame,
        *product_columns: str,
        how: str = "inner",
        hot_in: DataFrame | None = None,
    ) -> DataFrame:
        """Add `unit_price` and the exact `amount` to rows with a product and a quantity."""
        priced = self.follow(
            df, schema.PRODUCT, "unit_price", *product_columns, how=how, hot_in=hot_in
        )
        return priced.withColumn("amount", line_amount())

    def with_country(
        self, df: DataFrame, *customer_columns: str, hot_in: DataFrame | None = None
    ) -> DataFrame:
        """Add `country_name` and `region_id` to rows with a customer."""
        with_country_id = self.follow(
            df, schema.CUSTOMER, "country_id", *customer_columns, hot_in=hot_in
        )
        return self.follow(
            with_country_id,
            schema.COUNTRY,
            "country_name",
            "region_id",
            hot_in=self.customers,
        )

    def with_region(self, df: DataFrame, *customer_columns: str) -> DataFrame:
        """Add `country_name` and `region_name` to rows with a customer."""
        return self.follow(
            self.with_country(df, *customer_columns), schema.REGION, "region_name"
        )

    def priced_lines(self, *product_columns: str, how: str = "inner") -> DataFrame:
        """Return the order lines with `unit_price` and `amount`; by default, only those whose product exists."""
        return self.with_amount(
            self.lines, *product_columns, how=how, hot_in=self.lines
        )

    def best_sellers(self) -> DataFrame | None:
        """Return the products whose prices `line_amounts` broadcasts when it cannot broadcast them all."""
        return keys_to_broadcast(
            self.lines, self.products.select("product_id", "unit_price"), "product_id"
        )

    def line_amounts(
        self, how: str = "inner", best_sellers: DataFrame | None = None
    ) -> DataFrame:
        """Return the lines as `priced_lines` does, trading extra scans for a smaller shuffle.

        When the product table is too large to broadcast, only lines for rarely sold products are shuffled. Passing
        `best_sellers` saves a scan. `has_product` is true, or null for a line whose product is unknown.
        """
        prices = self.products.select(
            "product_id", "unit_price", lit(True).alias("has_product")
        )
        priced = split_lookup_join(self.lines, prices, "product_id", how, best_sellers)
        return priced.withColumn("amount", line_amount())

    def category_lines(self) -> DataFrame:
        """Return the priced lines whose category exists, with `category_name`."""
        return self.follow(
            self.priced_lines("category_id"), schema.CATEGORY, "category_name"
        )

    def product_sums(
        self,
        group_by: Mapping[str, Column],
        *columns: str,
        where: Column | None = None,
        how: str = "inner",
    ) -> DataFrame:
        """Return partial sums of `lines` and `units` by the named expressions, with `unit_price` and product columns.

        Intended for jobs that need no customer data. When the product table is too large to broadcast, the lines
        are pre-aggregated per product, so the join shuffles sums instead of lines and has no hot key.
        """
        measures = {"lines": lit(1), "units": col("quantity_ordered")}
        df = (self.lines if where is None else self.lines.filter(where)).withColumns(
            {**group_by, **measures}
        )
        if not fits_broadcast(
            self.products.select("product_id", "unit_price", *columns)
        ):
            df = df.groupBy("product_id", *group_by).agg(
                *_sum_exprs({name: name for name in measures})
            )
        return self.follow(
            df.select("product_id", *group_by, *measures),
            schema.PRODUCT,
            "unit_price",
            *columns,
            how=how,
        )

    def category_sums(
        self,
        group_by: Mapping[str, Column],
        where: Column | None = None,
        how: str = "inner",
    ) -> DataFrame:
        """Return `product_sums` with `category_name`; by default, only rows whose product and category exist."""
        partial_sums = self.product_sums(group_by, "category_id", where=where, how=how)
        return self.follow(partial_sums, schema.CATEGORY, "category_name", how=how)

    def sum_by_place(
        self,
        df: DataFrame,
        location_columns: Sequence[str],
        group_by: Sequence[str] = (),
        **measures: Column | str,
    ) -> DataFrame:
        """Sum each named measure by customer location (`country_name`, `region_name` or both) and `group_by`.

        When the customer table is too large to broadcast, the rows are pre-aggregated per customer, so the
        join shuffles totals instead of lines and hot customer keys are reduced before the shuffle.
        """
        if not fits_broadcast(self.customers.select("customer_id", "country_id")):
            df = df.groupBy("customer_id", *group_by).agg(*_sum_exprs(measures))
            measures = {name: name for name in measures}
        with_location = (
            self.with_region(df)
            if "region_name" in location_columns
            else self.with_country(df)
        )
        return with_location.groupBy(*location_columns, *group_by).agg(
            *_sum_exprs(measures)
        )

    def first_day(self) -> Column:
        """Return the earliest order date as a scalar subquery."""
        return self.lines.agg(F.min("order_date")).scalar()

    def last_day(self) -> Column:
        """Return the latest order date as a scalar subquery."""
        return self.lines.agg(F.max("order_date")).scalar()


def _sum_exprs(measures: dict[str, Column | str]) -> list[Column]:
    return [F.sum(measure).alias(name) for name, measure in measures.items()]
