"""Tests for order line key lookups when the product dimension is too large to broadcast. All purchases are synthetic."""

from __future__ import annotations

from datetime import date
from types import SimpleNamespace

import pytest

from tallyhouse import SalesModel
from tallyhouse.loading.builders import build_order_lines
from tallyhouse.sources.scratch import materialize
from tests.support import (
    create_df,
    settings,
    collect_sorted_rows,
    work_done,
    write_tables,
)

DAY = date(2025, 3, 1)
PURCHASE_SCHEMA = "file_id bigint, line_no bigint, item_no int, customer_name string, product_name string, order_date date"


@pytest.fixture
def model(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        dim_customer=[
            (1, "Kai", "", "", "", 1),
            (2, "Zoe", "Park", "", "", 1),
            (3, "Kai", "", "", "", 1),
        ],
        dim_product=[(key, f"Tea {key % 4000}", 1, 1) for key in range(8000)]
        + [(8000, "", 1, 1), (8001, None, 1, 1)],
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "16k"}):
        yield SalesModel.open(spark, data_dir)


def create_export_stub(spark, product_names: list[str]) -> SimpleNamespace:
    """Stub one purchase per product, duplicating the first. Every other purchase is by Kai and has a null file_id."""
    rows = [
        (i % 2 or None, i, 1, "Zoe Park" if i % 2 else "Kai", name, DAY)
        for i, name in enumerate(product_names)
    ]
    purchases_df = create_df(spark, PURCHASE_SCHEMA, rows[:1] + rows).selectExpr(
        "*", "1 AS quantity_ordered"
    )
    return SimpleNamespace(purchases=materialize(purchases_df))


def test_purchases_of_frequent_products_are_shuffled_only_for_numbering(spark, model):
    tea_numbers = [i % 7 if i % 20 else i % 4000 for i in range(40_000)]
    export = create_export_stub(
        spark, [f"Tea {number}" for number in tea_numbers] + [""]
    )
    with work_done(spark) as metrics:
        actual = collect_sorted_rows(build_order_lines(export, model))
    product_ids = [number + 4000 for number in tea_numbers] + [8000]
    foreign_keys = [(2, key) for key in product_ids[1::2]] + [
        (3, key) for key in product_ids[:1] + product_ids[::2]
    ]
    assert actual == [
        (order_id, *keys, DAY, 1) for order_id, keys in enumerate(foreign_keys, start=1)
    ]
    assert metrics["shuffled"] < 1.5 * len(tea_numbers)


def test_rare_unknown_product_raises_with_product_name(spark, model):
    export = create_export_stub(spark, ["Tea 1"] * 20_000 + ["Jam"])
    with pytest.raises(Exception, match="unknown product 'Jam'"):
        build_order_lines(export, model).collect()
