"""Test report behaviour that row-set comparisons miss: sort order, parameters and column pruning."""

from datetime import date
from decimal import Decimal

import pytest

from starhouse.quality.queries import audit_supplied_amounts
from starhouse.reports import queries
from starhouse.reports.report import open_report
from tests.awkward_tables import write_tables
from tests.support import to_multiset, get_physical_plan


@pytest.mark.parametrize(
    ("report", "column", "descending"),
    [
        (queries.revenue_by_category, "total_revenue", True),
        (queries.revenue_by_country, "revenue", True),
        (queries.top_customers, "lifetime_value", True),
        (queries.order_status_breakdown, "count", True),
        (queries.daily_order_trend, "order_date", False),
    ],
)
def test_reports_are_sorted(spark, data_folder, report, column, descending):
    column_values = [
        row[column] for row in report(spark, data_folder("sf0.001")).collect()
    ]
    assert len(column_values) > 3 and column_values == sorted(
        column_values, reverse=descending
    )


def test_top_customers_takes_n_without_a_full_sort(spark, data_folder):
    top_df = queries.top_customers(spark, data_folder("sf0.001"), n=3)
    assert "TakeOrderedAndProject" in get_physical_plan(top_df)
    assert (
        top_df.collect()
        == queries.top_customers(spark, data_folder("sf0.001")).collect()[:3]
    )


def test_report_scans_only_required_columns(spark, data_folder):
    plan = get_physical_plan(queries.revenue_by_category(spark, data_folder("sf0.001")))
    assert "struct<order_id:string,product_id:string,amount:decimal(18,2)>" in plan
    assert "struct<product_id:string,category:string>" in plan


def test_new_report_replaces_previous_version(spark, data_folder, tmp_path):
    assert not queries.report_tables(
        spark, data_folder("sf0.001"), str(tmp_path)
    ).isEmpty()
    assert queries.report_tables(spark, data_folder("empty"), str(tmp_path)).isEmpty()
    assert open_report(spark, str(tmp_path)).version == 2


def test_smaller_tolerance_factor_flags_more_amounts(spark, data_folder):
    flagged = (
        to_multiset(audit_supplied_amounts(spark, data_folder("sf0.001"), factor))
        for factor in (2, 1.05)
    )
    assert next(flagged) < next(flagged)


def test_trend_refresh_updates_old_and_new_dates_when_order_date_changes(
    spark, tmp_path
):
    def make_fact_row(order_id, day):
        return (order_id, "C1", "P1", 1, date(2025, 1, day), Decimal(5), "Pending")

    # Synthetic customer, product and order data.
    data_dir = write_tables(
        tmp_path,
        raw_customers=[("C1", "Ann", "ann@shop.test", "uk", None, 1)],
        raw_products=[("P1", "Kite", "toys", "5", 1)],
        raw_orders=[
            ("O1", "C1", "P1", "1", "2025-01-04", "5", "pending", "orders_1.csv", 1),
            ("O2", "C1", "P1", "1", "2025-01-02", "9", "pending", "orders_1.csv", 2),
        ],
        fact_orders=[
            make_fact_row("O1", 1),
            make_fact_row("O2", 2),
            make_fact_row("O3", 3),
        ],
    )
    assert sorted(
        to_multiset(queries.refresh_daily_trend(spark, data_dir)).elements()
    ) == [
        (date(2025, 1, 1), 0, 0, 0, "emptied"),
        (date(2025, 1, 2), 1, 9, 1, "restated"),
        (date(2025, 1, 3), 1, 5, 1, "same"),
        (date(2025, 1, 4), 1, 5, 1, "new"),
    ]
