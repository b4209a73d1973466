"""Deployment configuration: file names, synonyms and quality gate thresholds."""

from collections.abc import Mapping
from dataclasses import dataclass, field

# Map accepted lowercase spellings to the canonical values stored in the warehouse.
COUNTRY_SYNONYMS = {
    "united states": "United States",
    "us": "United States",
    "usa": "United States",
    "u.s.a": "United States",
    "canada": "Canada",
    "ca": "Canada",
    "united kingdom": "United Kingdom",
    "uk": "United Kingdom",
    "germany": "Germany",
    "de": "Germany",
    "india": "India",
    "in": "India",
}
CATEGORIES = ("Apparel", "Electronics", "Books", "Toys", "Home")
STATUSES = ("Pending", "Shipped", "Delivered", "Cancelled")
CATEGORY_SYNONYMS = {category.lower(): category for category in CATEGORIES}
STATUS_SYNONYMS = {status.lower(): status for status in STATUSES}


@dataclass(frozen=True)
class FileNames:
    """Source file names: three snapshots and a glob pattern for the order files.

    Disable ``quoted_line_breaks`` if no CSV value contains a line break, so Spark can split large
    files across tasks. Otherwise each part file is read by a single task.
    """

    customers: str = "customers.csv"
    products: str = "products.csv"
    orders: str = "orders_*.csv"
    web_events: str = "web_events.json"
    quoted_line_breaks: bool = True


@dataclass(frozen=True)
class Synonyms:
    """Mappings from accepted spellings to canonical values for the three categorical columns."""

    countries: Mapping[str, str] = field(default_factory=COUNTRY_SYNONYMS.copy)
    categories: Mapping[str, str] = field(default_factory=CATEGORY_SYNONYMS.copy)
    statuses: Mapping[str, str] = field(default_factory=STATUS_SYNONYMS.copy)


@dataclass(frozen=True)
class GateLimits:
    """Thresholds and allowed values for the quality gates.

    An empty quarantine usually means that invalid rows were silently dropped. Set
    ``min_rejects`` to 0 for a feed that is known to be clean.
    """

    min_customers: int = 10
    min_products: int = 5
    min_orders: int = 10
    min_rejects: int = 1
    statuses: tuple[str, ...] = STATUSES


@dataclass(frozen=True)
class Settings:
    """Settings for a pipeline run.

    With ``publish_after_gates`` the load stays invisible to readers until every gate has passed.
    Without it, loaded tables are visible immediately and a failing gate only fails the run.
    """

    files: FileNames = field(default_factory=FileNames)
    synonyms: Synonyms = field(default_factory=Synonyms)
    limits: GateLimits = field(default_factory=GateLimits)
    publish_after_gates: bool = False
