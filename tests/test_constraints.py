"""Tests for the constraint checks that run before each load commits."""

from __future__ import annotations

import pytest

from tallyhouse.quality.constraints import (
    ConstraintViolation,
    find_duplicate_keys,
    enforce_constraints,
)
from tallyhouse.schema import COUNTRY, REGION
from tests.support import create_df, create_sales_model, collect_sorted_rows

# Boundary values for the 64-key blocks and the 64-bit integer range.
EDGE_KEYS = [-(2**63), -65, -64, -1, 0, 63, 64, 2**63 - 1]


def check_countries(spark, countries):
    existing_tables = {
        REGION: create_df(spark, REGION.schema, [(key, "") for key in EDGE_KEYS * 2]),
        COUNTRY: create_df(spark, COUNTRY.schema, [(100, "Stored orphan", 404)]),
    }
    enforce_constraints(
        {COUNTRY: create_df(spark, COUNTRY.schema, countries)}, existing_tables
    )


def test_valid_rows_pass_despite_violations_in_existing_rows(spark):
    check_countries(spark, [(key, "", key) for key in EDGE_KEYS])


@pytest.mark.parametrize(
    ("fault", "message"),
    [
        ((63, "", 0), "dim_country: country_id 63 is repeated"),
        ((100, "", 0), "dim_country: country_id 100 is repeated"),
        ((1, "", 62), "dim_region: region_id 62 is referred to but absent"),
        ((1, None, 0), "dim_country: country_id 1 has a missing value"),
        ((1, "", None), "dim_country: country_id 1 has a missing value"),
        ((None, "", 0), "dim_country: country_id None has a missing value"),
    ],
)
def test_error_message_identifies_violation(spark, fault, message):
    with pytest.raises(ConstraintViolation, match=message):
        check_countries(spark, [*((key, "", key) for key in EDGE_KEYS), fault])


def test_distinguishes_exact_duplicates_from_conflicting_rows(spark):
    regions = [
        (1, "a"),
        (2, None),
        (2, None),
        (-1, "a"),
        (-1, "A"),
        (-1, "A"),
        (None, "a"),
        (None, "a"),
    ]
    assert collect_sorted_rows(
        find_duplicate_keys(
            create_sales_model(spark, dim_region=regions), [COUNTRY, REGION]
        )
    ) == [
        ("dim_region", -1, 3, 2),
        ("dim_region", 2, 2, 1),
    ]
    assert find_duplicate_keys(
        create_sales_model(spark, dim_region=regions[:2]), [COUNTRY, REGION]
    ).isEmpty()
