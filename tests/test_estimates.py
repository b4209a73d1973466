"""Check that estimates and samples stay within their documented bounds of the exact result."""

from collections import Counter, defaultdict

import pytest

from starhouse.functions import duckdb_sql as sql
from starhouse.profiling.duckdb_sql import PROFILE_COLUMNS
from starhouse.profiling.queries import approx_hot_keys, approx_profile_distinct
from starhouse.quality.queries import sample_rejects_for_review
from starhouse.reports.estimates import PERCENTILES
from starhouse.reports.queries import approx_amount_quantiles, approx_unique_customers
from starhouse.schemas import ALL_REJECTS
from tests.support import to_multiset, run_sql


@pytest.fixture(params=["sf0.1", "awkward", "empty"])
def data_dir(request, data_folder):
    return data_folder(request.param)


def assert_close_counts(estimated, exact):
    """Assert that rows match, allowing the last column (a distinct count) to differ by 5% or 2."""
    actual, expected = (
        {row[:-1]: row[-1] for row in to_multiset(data)} for data in (estimated, exact)
    )
    assert actual == pytest.approx(expected, rel=0.05, abs=2)


def test_approx_distinct_values_per_column(spark, data_dir):
    exact_sql = f"""
        SELECT table_name, column_name, row_count - missing_count, distinct_count
        FROM ({PROFILE_COLUMNS})"""
    assert_close_counts(
        approx_profile_distinct(spark, data_dir), run_sql(exact_sql, data_dir)
    )


def test_approx_distinct_customers_per_period(spark, data_dir):
    exact_sql = """
        SELECT grain, date_trunc(grain, order_date)::DATE, count(*), count(DISTINCT customer_id)
        FROM (SELECT *, unnest(['day', 'week', 'month']) AS grain FROM fact_orders) GROUP BY ALL
        UNION ALL SELECT 'all', min(order_date), count(*), count(DISTINCT customer_id)
        FROM fact_orders HAVING count(*) > 0"""
    assert_close_counts(
        approx_unique_customers(spark, data_dir), run_sql(exact_sql, data_dir)
    )


def test_approx_quantiles_are_observed_amounts_within_rank_error(spark, data_dir):
    amounts_sql = (
        "SELECT category, amount FROM fact_orders JOIN dim_products USING (product_id)"
    )
    by_category = defaultdict(list)
    for category, amount in to_multiset(run_sql(amounts_sql, data_dir)).elements():
        by_category[category].append(amount)
    estimates = sorted(approx_amount_quantiles(spark, data_dir).collect())
    assert [row[:2] for row in estimates] == [
        (c, p) for c in sorted(by_category) for p in PERCENTILES
    ]
    for category, percentile, order_count, estimate in estimates:
        quantile, amounts = percentile / 100, by_category[category]
        assert order_count == len(amounts) and estimate in amounts
        assert (
            sum(amount < estimate for amount in amounts)
            <= (quantile + 0.001) * order_count + 1
        )
        assert (
            sum(amount <= estimate for amount in amounts)
            >= (quantile - 0.001) * order_count - 1
        )


def test_approx_hot_keys_includes_all_frequent_keys_and_no_rare_keys(spark, data_dir):
    order_keys = ["order_id", "customer_id", "product_id"]
    key_specs = [
        (key, key, sql.clean_text_columns("raw_orders", order_keys))
        for key in order_keys
    ]
    key_specs += [
        ("email", "lower(email)", sql.clean_text_columns("raw_customers", ["email"]))
    ]
    key_specs += [("user_id", "user_id", "raw_web_events")]
    estimates = approx_hot_keys(spark, data_dir).collect()
    for key_name, expr, table in key_specs:
        counts = to_multiset(
            run_sql(f"SELECT {expr} FROM {table} WHERE {expr} IS NOT NULL", data_dir)
        )
        rows, total_rows = [
            row for row in estimates if row.key_name == key_name
        ], counts.total()
        hot_keys = {
            key for (key,), count in counts.items() if count >= 0.01 * total_rows
        }
        assert hot_keys <= {row.key_value for row in rows}
        for row in rows:
            count = counts[(row.key_value,)]
            assert row.total_rows == total_rows and count >= 0.005 * total_rows
            assert abs(row.rows_estimate - count) <= 0.005 * total_rows


def test_review_sample_stratifies_stored_rejects_by_table_and_reason(spark, data_dir):
    stored_rejects = to_multiset(run_sql("FROM stored_rejects", data_dir))
    sizes = Counter(
        (table, reason) for table, _, reason, _ in stored_rejects.elements()
    )
    sample_df = sample_rejects_for_review(spark, data_dir, n=7, seed=3)
    assert to_multiset(sample_df.select(ALL_REJECTS.names)) <= stored_rejects
    assert to_multiset(
        sample_df.select("reject_table", "reason", "draw_no", "group_rows")
    ) == Counter(
        (*group, draw + 1, size)
        for group, size in sizes.items()
        for draw in range(min(size, 7))
    )
