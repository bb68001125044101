"""Tests for profiles estimated from purchases. Each customer's own labels are held out, so accuracy is out-of-sample."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from tallyhouse import SalesModel, Warehouse
from tallyhouse.analysis.customers import BIRTH_YEARS, INCOME_BANDS
from tallyhouse.learning.demographics import (
    COMPLETED_TABLE,
    PROFILE_ATTRIBUTES,
    estimate_profiles,
)
from tallyhouse.plans.estimates import infer_customer_demographics
from tallyhouse.schema import CUSTOMER_PROFILE
from tests.support import (
    CLUSTER_LIKE_CONF,
    get_data_folder,
    create_df,
    create_sales_model,
    settings,
    collect_sorted_rows,
)

ESTIMATE_COLUMNS = [f"{name}_estimate" for name in PROFILE_ATTRIBUTES]


def index_by_customer(df):
    return df.toPandas().set_index("customer_id").sort_index()


@pytest.fixture(scope="module")
def sample(spark):
    return SalesModel.open(spark, get_data_folder("sf0.1"))


@pytest.fixture(scope="module")
def output(tmp_path_factory):
    return str(tmp_path_factory.mktemp("profiles"))


@pytest.fixture(scope="module")
def estimates(spark, output):
    return index_by_customer(
        infer_customer_demographics(spark, get_data_folder("sf0.1"), output)
    )


def test_all_customers_have_estimates_in_valid_range(sample, estimates):
    assert estimates.index.is_unique and len(estimates) == sample.customers.count()
    assert estimates.birth_year_estimate.between(*BIRTH_YEARS).all()
    assert estimates.household_size_estimate.between(1, 20).all()
    assert estimates.income_band_estimate.isin(INCOME_BANDS).all()


@pytest.mark.parametrize(
    ("name", "unexplained"), [("birth_year", 0.6), ("household_size", 0.8)]
)
def test_numeric_estimates_beat_mean_baseline(estimates, name, unexplained):
    squared_errors = (estimates[name] - estimates[f"{name}_estimate"]) ** 2
    assert squared_errors.mean() < unexplained * estimates[name].var()


def test_income_estimates_beat_majority_class_baseline(estimates):
    labeled = estimates.dropna(subset="income_band")
    baseline_accuracy = labeled.income_band.value_counts(normalize=True).max()
    assert (
        labeled.income_band == labeled.income_band_estimate
    ).mean() > baseline_accuracy + 0.05


def test_completed_profiles_keep_reported_values_and_flag_imputed_values(
    spark, estimates, output
):
    completed = index_by_customer(Warehouse(spark, output).read(COMPLETED_TABLE))
    assert completed.notna().all(axis=None)
    for name in PROFILE_ATTRIBUTES:
        is_reported = estimates[name].notna()
        assert (completed[f"{name}_is_estimate"] != is_reported).all()
        assert (completed[name][is_reported] == estimates[name][is_reported]).all()
    assert (completed.birth_year - estimates.birth_year_estimate)[
        completed.birth_year_is_estimate
    ].abs().max() <= 0.5


def test_customer_labels_affect_only_other_customers_estimates(
    spark, sample, estimates
):
    customer_id = int(estimates.dropna().index[0])
    outlier_df = create_df(
        spark, CUSTOMER_PROFILE.schema, [(customer_id, 1920, 2**31 - 1, " TOP ")]
    )
    profiles_df = (
        sample.table(CUSTOMER_PROFILE)
        .where(col("customer_id") != customer_id)
        .union(outlier_df)
    )
    model = SalesModel(
        lambda table: profiles_df if table is CUSTOMER_PROFILE else sample.table(table)
    )
    with settings(spark, CLUSTER_LIKE_CONF):
        updated = index_by_customer(estimate_profiles(model))
    assert updated.loc[customer_id, list(PROFILE_ATTRIBUTES)].tolist() == [
        1920,
        2**31 - 1,
        "top",
    ]
    assert (
        updated.loc[customer_id, ESTIMATE_COLUMNS].tolist()
        == estimates.loc[customer_id, ESTIMATE_COLUMNS].tolist()
    )
    assert (
        0
        < (updated.household_size_estimate - estimates.household_size_estimate)
        .abs()
        .max()
        < 0.5
    )


def test_single_labeled_customer_gets_defaults_and_informs_other_estimates(spark):
    model = create_sales_model(
        spark,
        dim_customer=[
            (customer_id, "Kai", "Roth", "", "", 1) for customer_id in range(1, 21)
        ],
        dim_product=[(1, "Tea", Decimal("-2.50"), 1)],
        order_detail=[
            (1, 2, 1, date(2024, 1, 1), 3),
            (2, 3, 9, date(2024, 1, 1), 1),
            (3, 99, 1, date(2024, 1, 1), 1),
        ],
        customer_profile=[(1, 1990, 4, "high"), (2, 1800, 0, ""), (99, 1930, 9, "low")],
    )
    labeled_row, *unlabeled_rows = collect_sorted_rows(estimate_profiles(model))
    assert labeled_row == (1, 1990, 4, "high", 1970.0, 1.0, "middle")
    assert len(unlabeled_rows) == 19 and {row[1:4] for row in unlabeled_rows} == {
        (None, None, None)
    }
    assert {row[4:] for row in unlabeled_rows} - {labeled_row[4:]} == {
        (1990.0, 4.0, "high")
    }
