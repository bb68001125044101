"""Declared schemas and keys of every table the library reads.

The sales model is a snowflake schema with one fact table:

    dim_region <- dim_country <- dim_customer <- order_detail -> dim_product -> dim_category

A foreign key always has the same name as the primary key it references.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

ID = LongType()
INT = IntegerType()
TEXT = StringType()
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()
PRICE = DecimalType(18, 2)


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition: name, schema, primary key and the parent tables it references.

    `entity` is the short name used for a model table in load summaries.
    """

    name: str
    schema: StructType
    key: str | None = None
    parents: tuple[Table, ...] = ()
    entity: str | None = None

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()


def _build_schema(**types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


REGION = Table(
    "dim_region",
    _build_schema(region_id=ID, region_name=TEXT),
    key="region_id",
    entity="region",
)
COUNTRY = Table(
    "dim_country",
    _build_schema(country_id=ID, country_name=TEXT, region_id=ID),
    key="country_id",
    parents=(REGION,),
    entity="country",
)
CUSTOMER = Table(
    "dim_customer",
    _build_schema(
        customer_id=ID,
        first_name=TEXT,
        last_name=TEXT,
        address=TEXT,
        city=TEXT,
        country_id=ID,
    ),
    key="customer_id",
    parents=(COUNTRY,),
    entity="customer",
)
CATEGORY = Table(
    "dim_category",
    _build_schema(category_id=ID, category_name=TEXT, category_description=TEXT),
    key="category_id",
    entity="productcategory",
)
PRODUCT = Table(
    "dim_product",
    _build_schema(product_id=ID, product_name=TEXT, unit_price=PRICE, category_id=ID),
    key="product_id",
    parents=(CATEGORY,),
    entity="product",
)
ORDER_DETAIL = Table(
    "order_detail",
    _build_schema(
        order_id=ID,
        customer_id=ID,
        product_id=ID,
        order_date=DATE,
        quantity_ordered=INT,
    ),
    key="order_id",
    parents=(CUSTOMER, PRODUCT),
    entity="orderdetail",
)

# In dependency order: parent tables before their children.
MODEL_TABLES = (REGION, COUNTRY, CUSTOMER, CATEGORY, PRODUCT, ORDER_DETAIL)

# A feed's key is the primary key of its target model table, not its message id.
ORDER_FEED = Table(
    "order_feed",
    _build_schema(
        feed_id=ID,
        change_kind=TEXT,
        order_id=ID,
        customer_id=ID,
        product_id=ID,
        store_id=ID,
        sold_at=TIMESTAMP_NTZ,
        quantity_ordered=INT,
        sent_at=TIMESTAMP_NTZ,
    ),
    key="order_id",
    parents=(CUSTOMER, PRODUCT),
)
CUSTOMER_FEED = Table(
    "customer_feed",
    _build_schema(
        change_id=ID,
        customer_id=ID,
        first_name=TEXT,
        last_name=TEXT,
        address=TEXT,
        city=TEXT,
        country_id=ID,
        changed_at=TIMESTAMP_NTZ,
    ),
    key="customer_id",
    parents=(COUNTRY,),
)
FEED_TABLES = (ORDER_FEED, CUSTOMER_FEED)

EXPORT_LINES = Table(
    "export_lines", _build_schema(file_id=ID, line_no=ID, line_text=TEXT)
)
STORE = Table(
    "dim_store",
    _build_schema(
        store_id=ID, store_name=TEXT, city=TEXT, country_id=ID, floor_area=INT
    ),
    key="store_id",
    parents=(COUNTRY,),
)
DOOR_COUNTS = Table(
    "door_counts",
    _build_schema(reading_id=ID, store_id=ID, counted_at=TIMESTAMP_NTZ, visitors=INT),
    key="reading_id",
    parents=(STORE,),
)
CUSTOMER_PROFILE = Table(
    "customer_profile",
    _build_schema(customer_id=ID, birth_year=INT, household_size=INT, income_band=TEXT),
    key="customer_id",
    parents=(CUSTOMER,),
)

TABLES = {
    table.name: table
    for table in (
        *MODEL_TABLES,
        *FEED_TABLES,
        EXPORT_LINES,
        STORE,
        DOOR_COUNTS,
        CUSTOMER_PROFILE,
    )
}
