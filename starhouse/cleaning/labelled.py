"""All four labelled sources, for jobs that analyse validation results without persisting them."""

from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame

from starhouse.cleaning import entities
from starhouse.config import Synonyms
from starhouse.functions.text import clean_text_column
from starhouse.operators.frames import is_small, clean_columns
from starhouse.operators.rules import Rule, filter_accepted
from starhouse.session import run_concurrently
from starhouse.sources.scratch import materialize
from starhouse.sources.tables import ShopTables


@dataclass(frozen=True)
class LabelledSources:
    """The ``raw`` tables with a reject ``reason`` column. Each plan is built on first access.

    Orders and events are validated against the clean dimensions, which are first materialized to
    scratch storage. Accurate size statistics often let Spark avoid shuffling the fact tables.
    """

    raw: ShopTables
    synonyms: Synonyms = field(default_factory=Synonyms)

    @cached_property
    def customers(self) -> DataFrame:
        """All customer rows with their validation results."""
        return entities.label_customers(self.raw.customers, self.synonyms.countries)

    @cached_property
    def products(self) -> DataFrame:
        """All product rows with their validation results."""
        return entities.label_products(self.raw.products, self.synonyms.categories)

    @cached_property
    def orders(self) -> DataFrame:
        """All order rows with their validation results."""
        return self.orders_against(*self.dimensions)

    @cached_property
    def web_events(self) -> DataFrame:
        """All web events with their validation results."""
        return entities.label_web_events(self.raw.web_events, self.known_customers)

    @cached_property
    def known_customers(self) -> DataFrame:
        """The id and country of each clean customer."""
        return materialize(
            filter_accepted(self.customers).select("customer_id", "country"),
            "customers",
        )

    @cached_property
    def known_products(self) -> DataFrame:
        """The id, category and price of each clean product."""
        return materialize(
            filter_accepted(self.products).drop("row_no", "product_name"), "products"
        )

    @property
    def dimensions(self) -> list[DataFrame]:
        """The clean customer and product dimensions, computed concurrently."""
        tasks = {
            "customers": lambda: self.known_customers,
            "products": lambda: self.known_products,
        }
        return list(run_concurrently(self.raw.orders.sparkSession, tasks).values())

    @property
    def order_keys(self) -> DataFrame:
        """Customer and product ids read directly from the raw orders, for hot key detection."""
        key_columns = ["customer_id", "product_id"]
        return clean_columns(self.raw.orders.select(key_columns), key_columns)

    def orders_against(
        self,
        customers: DataFrame,
        products: DataFrame,
        uniqueness: Rule = entities.DEDUPLICATE_BY_ORDER_ID,
        described: bool = True,
    ) -> DataFrame:
        """Label all order rows using the given dimensions and uniqueness rule."""
        raw_df = self.raw.orders
        if is_small(raw_df):
            # Spark scans a few megabytes in one task, so repartition to parallelise parsing.
            # Partitioning by order id avoids a second shuffle for deduplication.
            raw_df = raw_df.repartition(clean_text_column("order_id"))
        statuses = self.synonyms.statuses
        return entities.label_orders(
            raw_df, customers, products, statuses, uniqueness, described
        )
