"""Resolve dimension names to surrogate keys. Appends can give a name several ids; lookups use the highest."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, count, lit, max_by, raise_error

from tallyhouse.functions.text import full_name
from tallyhouse.model import SalesModel
from tallyhouse.operators.frames import union_all
from tallyhouse.operators.joins import lookup_join, split_lookup_join
from tallyhouse.operators.partitions import fits_broadcast
from tallyhouse.schema import CATEGORY, COUNTRY, CUSTOMER, PRODUCT, REGION, Table

# The name column used as the join key for each dimension's lookup.
NAME_COLUMN = {
    REGION: "region_name",
    COUNTRY: "country_name",
    CUSTOMER: "full_name",
    CATEGORY: "category_name",
    PRODUCT: "product_name",
}


def get_dimension_kind(dimension: Table) -> str:
    """Return the dimension's entity type: region, country, customer, category or product."""
    return dimension.name.removeprefix("dim_")


def stored_name(dimension: Table) -> Column:
    """Return the column expression for a dimension row's lookup name."""
    return (
        full_name() if dimension is CUSTOMER else col(NAME_COLUMN[dimension])
    ).alias(NAME_COLUMN[dimension])


def build_name_lookup(dimension: Table, dim_df: DataFrame, *columns: str) -> DataFrame:
    """Return one row per exact name with its highest id, that row's `columns`, and its number of ids (`id_count`)."""
    return dim_df.groupBy(stored_name(dimension)).agg(
        F.max(dimension.key).alias(dimension.key),
        *(max_by(column, dimension.key).alias(column) for column in columns),
        count("*").alias("id_count"),
    )


def build_name_lookups(model: SalesModel, *dimensions: Table) -> DataFrame:
    """Union the name lookups of several dimensions, with `kind` identifying the dimension."""
    return union_all(
        build_name_lookup(dimension, model.table(dimension)).select(
            lit(get_dimension_kind(dimension)).alias("kind"),
            col(NAME_COLUMN[dimension]).alias("name"),
            col(dimension.key).alias("resolved_id"),
            "id_count",
        )
        for dimension in dimensions
    )


def _build_id_lookup(dimension: Table, dim_df: DataFrame) -> DataFrame:
    """Build the name-to-id lookup. A broadcast-sized table is aggregated in one partition to avoid a shuffle."""
    return build_name_lookup(
        dimension, dim_df.coalesce(1) if fits_broadcast(dim_df) else dim_df
    ).drop("id_count")


def resolve_or_drop(df: DataFrame, dimension: Table, dim_df: DataFrame) -> DataFrame:
    """Replace the dimension's name column with its id, dropping unmatched rows."""
    join_key = NAME_COLUMN[dimension]
    return lookup_join(df, _build_id_lookup(dimension, dim_df), join_key).drop(join_key)


def resolve_or_fail(
    df: DataFrame,
    dimension: Table,
    dim_df: DataFrame,
    hot_in: DataFrame | None = None,
    split: bool = False,
) -> DataFrame:
    """Replace the dimension's name column with its id. An unmatched name fails the job and appears in the error.

    Use `split` for a scan skewed towards a few hot keys: `split_lookup_join` avoids shuffling their rows.
    """
    join_key = NAME_COLUMN[dimension]
    id_lookup = _build_id_lookup(dimension, dim_df)
    unmatched_error = raise_error(
        concat(lit(f"unknown {get_dimension_kind(dimension)} '"), join_key, lit("'"))
    )
    joined = (
        split_lookup_join(df, id_lookup, join_key, "left")
        if split
        else lookup_join(df, id_lookup, join_key, "left", hot_in)
    )
    return joined.withColumn(
        dimension.key, coalesce(dimension.key, unmatched_error)
    ).drop(join_key)
