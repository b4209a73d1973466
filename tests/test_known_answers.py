"""Check reports, profiles and audits on ``SMALL_SHOP`` against hand-computed results.

Each expected result has one line per row, with '-' for null. Its key is a job name, optionally
followed by a colon and a SQL filter condition.
"""

from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime
from decimal import Decimal

import pytest

from starhouse.identity import queries as identity
from starhouse.profiling import queries as profiling
from starhouse.quality import queries as quality
from starhouse.reports import queries as reports
from tests.awkward_tables import write_tables
from tests.small_shop import SMALL_SHOP

PACKAGES = {
    "identity": identity,
    "profiling": profiling,
    "quality": quality,
    "reports": reports,
}

SORTED_REPORT_ANSWERS = {
    "reports.revenue_by_category": """
        Toys|3|40|13.33
        Books|1|2.01|1.01""",
    "reports.revenue_by_country": """
        Canada|3|25.01
        India|2|25.01""",
    "reports.top_customers": """
        C1|Ann|India|2|25.01|2025-03-02
        C2|Bo|Canada|3|25.01|2025-02-01""",
    "reports.order_status_breakdown": """
        Pending|3|35.01
        Shipped|2|20
        Cancelled|1|5.01
        shipped|1|-3""",
}
REPORT_ANSWERS = {
    "reports.rejects_summary": """
        rej_legacy|other|1
        rej_orders|Invalid quantity|1
        rej_orders|invalid quantity|2
        rej_orders|unknown status|1""",
    "reports.report_tables": """
        revenue_by_category|1|Toys|3|40
        revenue_by_category|2|Books|1|2.01
        top_customers|1|C1|2|25.01
        top_customers|2|C2|3|25.01
        daily_order_trend|1|2025-01-05|3|40
        daily_order_trend|2|2025-01-06|1|-3
        daily_order_trend|3|2025-02-01|2|15.01
        daily_order_trend|4|2025-03-02|1|5.01
        revenue_by_country|1|Canada|3|25.01
        revenue_by_country|2|India|2|25.01
        order_status_breakdown|1|Pending|3|35.01
        order_status_breakdown|2|Shipped|2|20
        order_status_breakdown|3|Cancelled|1|5.01
        order_status_breakdown|4|shipped|1|-3
        rejects_summary|1|rej_legacy: other|1|-
        rejects_summary|2|rej_orders: Invalid quantity|1|-
        rejects_summary|3|rej_orders: invalid quantity|2|-
        rejects_summary|4|rej_orders: unknown status|1|-""",
    "reports.top_products_per_category": """
        Books|1|P2|Atlas|2|2.01|2
        Toys|1|P1|Kite|2|20|1
        Toys|2|P3|Ball|1|20|1""",
    "reports.customer_activity_summary": """
        C1|India|3|25.01|2025-01-05|2025-03-02|4|2025-01-02 00:20
        C2|Canada|3|25.01|2025-01-05|2025-02-01|0|-
        C3|India|0|0|-|-|0|-
        C4|Canada|0|0|-|-|0|-""",
    "reports.order_details": """
        O1|C1|P1|1|2025-01-05|10|Shipped|Ann|ann@s.test|India|-|Kite|Toys|4
        O1|C1|P1|1|2025-01-05|10|Shipped|Ann|ann@s.test|India|-|Kite|Toys|4
        -|C1|P2|1|2025-03-02|5.01|Cancelled|Ann|ann@s.test|India|-|Atlas|Books|10
        O2|C2|P3|2|2025-01-05|20|Pending|Bo|bo@s.test|Canada|2025-01-01|Ball|Toys|1
        O3|C2|P2|0|2025-01-06|-3|shipped|Bo|bo@s.test|Canada|2025-01-01|Atlas|Books|10
        O4|c1|P9|1|2025-02-01|7|Pending|-|-|-|-|-|-|-
        O5|C2|P9|1|2025-02-01|8.01|Pending|Bo|bo@s.test|Canada|2025-01-01|-|-|-""",
    "reports.revenue_cube_from_raw: country <> 'United Kingdom' AND category <> 'Toys'": """
        ALL|ALL|ALL|3|40.02|3
        ALL|India|ALL|2|30|2
        2025-01|ALL|ALL|2|20.02|2
        2025-01|India|ALL|1|10|1
        ALL|ALL|Books|1|20|1
        ALL|India|Books|1|20|1
        unknown|ALL|ALL|1|20|1
        unknown|India|ALL|1|20|1
        unknown|ALL|Books|1|20|1
        unknown|India|Books|1|20|1""",
    "reports.customer_cohort_retention": """
        2025-01-01|0|2|2|4|37|1|37
        2025-01-01|1|2|1|1|8.01|0.5|45.01
        2025-01-01|2|2|1|1|5.01|0.5|50.02
        2025-02-01|0|1|1|1|7|1|7
        2025-02-01|1|1|0|0|0|0|7""",
    "reports.web_conversion_funnel": """
        2025-01-01|1|view|1|1|1
        2025-01-01|2|add_to_cart|1|1|1
        2025-01-01|3|checkout|1|1|1
        2025-01-01|4|purchase|1|1|1
        2025-01-02|1|view|1|1|1
        2025-01-02|2|add_to_cart|0|0|0
        2025-01-02|3|checkout|0|0|-
        2025-01-02|4|purchase|0|0|-""",
}
PROFILING_ANSWERS = {
    "profiling.profile_columns: column_name IN ('email', 'country', 'event', 'page', 'ts_ms')": """
        raw_customers|email|6|1|0.167|4|0|10
        raw_customers|country|6|0|0|4|1|4
        raw_web_events|event|4|0|0|2|0|4
        raw_web_events|page|4|1|0.25|2|0|1
        raw_web_events|ts_ms|4|1|0.25|2|0|4""",
    "profiling.profile_value_variants: column_name = 'country'": """
        country|in|India|2|0.333
        country| IN|India|1|0.167
        country|uk|United Kingdom|2|0.333
        country|Mars|-|1|0.167""",
    "profiling.profile_date_formats": """
        signup_date|Y-M-D|1|0|2025-01-02|2025-01-02
        signup_date|M/D/Y|1|1|2025-03-04|2025-03-04
        signup_date|D/M/Y|1|0|2025-03-28|2025-03-28
        signup_date|missing|2|0|-|-
        signup_date|unreadable|1|0|-|-
        order_date|Y-M-D|9|0|2025-01-05|2025-01-05
        order_date|M/D/Y|1|1|2025-01-02|2025-01-02
        order_date|missing|1|0|-|-""",
    "profiling.profile_number_formats": """
        price|dollar|1|0|4.01|4.01|4.01
        price|plain|3|1|0|11|21
        price|unreadable|1|0|-|-|-
        amount|dollar|1|0|20|20|20
        amount|plain|6|0|1|10|18
        amount|missing|4|0|-|-|-
        quantity|plain|11|1|0|2.5|12.5""",
    "profiling.profile_value_shapes: column_name = 'order_date'": """
        order_date|9999-99-99|9|0|2025-01-05
        order_date|99/99/9999|1|0|01/02/2025
        order_date|9-Aaa-9999|0|4|5-Jan-2023
        order_date|aaaa|0|1|soon
        order_date|-|1|0|-""",
    "profiling.profile_duplicate_keys": """
        customer_id|C1|2|1|1|6
        email|ann@s.test|2|1|1|6
        email|bo@s.test|2|2|3|4
        product_id|P2|2|2|2|5
        order_id|O10|2|2|7|8
        order_id|UNSET|3|3|9|11""",
    "profiling.profile_orphan_keys": """
        orders.customer_id|C2|1|0.091
        orders.customer_id|-|1|0.091
        web_events.user_id| C1|1|0.25
        web_events.user_id|-|1|0.25""",
    "profiling.profile_issue_summary": """
        customers|malformed email|1
        customers|unknown country|1
        customers|no date|3
        customers|duplicate id|1
        customers|duplicate email|2
        products|invalid price|2
        products|unrecognised category|1
        products|duplicate id|1
        orders|duplicate id|3
        orders|invalid quantity|1
        orders|no amount|4
        orders|no date|1
        orders|unknown status|1
        orders|unknown customer|2
        orders|unknown product|0
        web_events|unknown customer|2""",
}
AUDIT_ANSWERS = {
    "quality.gate_violations": """
        no_null_primary_keys|dim_customers|customer_id|-|-
        no_null_primary_keys|dim_products|product_id|-|-
        no_null_primary_keys|fact_orders|order_id|-|-
        no_orphan_foreign_keys|fact_orders|customer_id|O4|c1
        no_orphan_foreign_keys|fact_orders|product_id|O4|P9
        no_orphan_foreign_keys|fact_orders|product_id|O5|P9
        no_orphan_foreign_keys|fct_web_events|user_id|5|C9
        no_orphan_foreign_keys|fct_web_events|user_id|6|C9
        no_orphan_foreign_keys|fct_web_events|user_id|7|C9
        amounts_positive|fact_orders|amount|O3|-3.00
        quantity_positive|fact_orders|quantity|O3|0
        no_duplicate_order_ids|fact_orders|order_id|O1|O1
        no_duplicate_order_ids|fact_orders|order_id|O1|O1
        status_values|fact_orders|status|O3|shipped""",
    "quality.preload_checks: observed > 0 OR NOT passed": """
        customers|preload_non_empty|3|True
        products|preload_non_empty|2|True
        orders|preload_non_empty|3|True
        orders|required_order_date|1|False
        web_events|preload_non_empty|1|True""",
    "quality.screen_backfill_files": """
        w|2|1|0|0|0|ok
        x|1|1|1|0|1|fails_load
        y|1|1|0|1|1|fails_gate
        z|1|0|0|0|0|empty""",
    "quality.order_file_scorecard": """
        orders_2025-01-31.csv|2025-02-01 12:00|0|0|0|0|0|-
        orders_2025-02-01.csv|2025-02-01 12:00|4|3|1|1|40.02|unknown customer_id
        orders_2025-02-03.csv|-|7|0|7|0|0|duplicate order_id""",
    "quality.order_file_calendar": """
        2025-01-31|2025-02-01 12:00|0|1|empty
        2025-02-01|2025-02-01 12:00|4|0|on_time
        2025-02-02|-|0|-|missing
        2025-02-03|-|7|-|waiting""",
    "quality.redelivered_order_files": """
        again|first|4|4|4|same
        cut|first|2|4|2|part
        cut|again|2|4|2|part
        other|first|5|4|2|overlap
        other|again|5|4|2|overlap
        longer|first|6|4|2|overlap
        longer|again|6|4|2|overlap
        longer|other|6|5|5|extended""",
    "quality.reconcile_source_to_warehouse": """
        2025-01-05|repeated|1|10|20
        2025-01-02|different|1|10.02|20
        -|source_only|1|20|0
        2025-01-06|warehouse_only|1|0|-3
        2025-02-01|warehouse_only|2|0|15.01
        2025-03-02|warehouse_only|1|0|5.01""",
    "quality.customer_snapshot_changes": """
        C1|same|-|-|0
        C2|evicted|-|C5|3
        C3|changed|name,signup_date|-|0
        C4|left|-|-|0
        C5|new|-|-|0""",
    "quality.reject_root_causes": """
        orders|unknown customer_id|duplicate email|1|1|3
        orders|unknown customer_id|not in source|1|1|0
        orders|unknown customer_id|null key|1|0|1
        orders|unknown product_id|invalid price|1|1|2
        web_events|unknown user_id|malformed email|1|1|-
        web_events|unknown user_id|not in source|1|1|-
        web_events|unknown user_id|null key|1|0|-""",
    "quality.reject_reason_drift: reject_table <> 'rej_customers'": """
        rej_legacy|other|1|0|1|-
        rej_products|invalid price|0|2|-|0.667
        rej_products|duplicate product_id|0|1|-|0.333
        rej_orders|Invalid quantity|1|0|0.25|0
        rej_orders|invalid quantity|2|1|0.5|0.125
        rej_orders|unknown status|1|0|0.25|0
        rej_orders|duplicate order_id|0|3|0|0.375
        rej_orders|unknown customer_id|0|3|0|0.375
        rej_orders|unknown product_id|0|1|0|0.125
        rej_web_events|unknown user_id|0|3|-|1""",
    "quality.recheck_orders_on_new_dimensions": """
        2|O2|C5|P1|unknown customer_id|clean|admitted
        5|O8|C2|P1|clean|unknown customer_id|dropped
        6|O9|C5|P3|unknown customer_id|unknown product_id|other_reason""",
    "quality.rejected_source_values": """
        customers|malformed email|NA|1|5
        products|invalid price|0|1|3
        products|invalid price|1,299.00|1|4
        orders|invalid quantity|0|1|7""",
    "quality.ignored_order_corrections": (
        "O10|correction|2|7|8|orders_2025-02-03.csv|invalid quantity|clean"
        "|quantity,amount,status|-|Pending|20\n"
        "UNSET|shared id|3|9|11|orders_2025-02-03.csv|unknown customer_id|clean"
        "|customer_id,status|Pending|Shipped|-"
    ),
    "quality.audit_supplied_amounts": "1|O1|P1|10|4.01|5.99",
    "quality.restate_imputed_amounts": "P1|4|4.01|1|10|10.02|0.02",
    "quality.flag_misread_dates": "2|O2|2025-02-01|2025-01-02|2025-02-01",
    "identity.recover_orders_by_identity": "4|O7|C6|C5|2",
}
ANSWERS = SORTED_REPORT_ANSWERS | REPORT_ANSWERS | PROFILING_ANSWERS | AUDIT_ANSWERS


def format_value(value) -> str:
    if isinstance(value, float | Decimal):
        return f"{round(float(value), 3):g}"
    if isinstance(value, datetime):
        return f"{value.astimezone(UTC):%Y-%m-%d %H:%M}"
    return "-" if value is None else str(value)


def run_query(spark, shop: str, question: str) -> list[str]:
    qualified_name, _, condition = question.partition(":")
    package, job_name = qualified_name.split(".")
    result_df = getattr(PACKAGES[package], job_name)(spark, shop)
    records = result_df.where(condition or "true").toArrow().to_pylist()
    return ["|".join(map(format_value, record.values())) for record in records]


@pytest.fixture(scope="module")
def replies(spark, tmp_path_factory):
    """Run all jobs concurrently, since a single job leaves most cores idle."""
    data_dir = write_tables(tmp_path_factory.mktemp("small-shop"), **SMALL_SHOP)
    with ThreadPoolExecutor(6) as pool:
        yield {
            question: pool.submit(run_query, spark, data_dir, question)
            for question in ANSWERS
        }


@pytest.mark.parametrize(
    "question", ANSWERS, ids=lambda question: question.partition(":")[0]
)
def test_job_matches_expected_output(replies, question):
    actual = replies[question].result()
    expected = [line.strip() for line in ANSWERS[question].strip().splitlines()]
    normalise = list if question in SORTED_REPORT_ANSWERS else sorted
    assert normalise(actual) == normalise(expected)
