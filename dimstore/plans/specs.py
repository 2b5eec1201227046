"""Declarations of the ten dimensions of the sales warehouse.

A dimension is a business key, the attributes it tracks and optionally a
parent dimension found by name.  One generic SCD2 operator serves them all;
a dimension with no tracked attribute and no parent is insert-only.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class DimensionSpec:
    table: str
    business_key: str
    source_key: str
    attributes: tuple[tuple[str, str], ...] = field(default=())
    parent: str | None = None
    parent_source: str | None = None

    @property
    def key(self) -> str:
        return f"{self.table}_key"

    @property
    def parent_key(self) -> str | None:
        return f"{self.parent}_key" if self.parent else None

    @property
    def attribute_names(self) -> list[str]:
        return [a for a, _ in self.attributes]

    @property
    def tracked(self) -> list[str]:
        """Columns whose change opens a new version."""
        return self.attribute_names + ([self.parent_key] if self.parent else [])

    @property
    def variant_columns(self) -> list[str]:
        """Member columns besides the business key: attributes, then the parent's name."""
        return self.attribute_names + (["parent_name"] if self.parent else [])

    @property
    def versioned(self) -> bool:
        return bool(self.tracked)

    @property
    def columns(self) -> list[str]:
        parent = [self.parent_key] if self.parent else []
        return [self.key, self.business_key, *self.attribute_names, *parent,
                "eff_start_date", "eff_end_date", "is_current"]


COUNTRY = DimensionSpec("country", "country_name", "country")
CATEGORY = DimensionSpec("category", "category_name", "category")
SEGMENT = DimensionSpec("segment", "segment_name", "segment")
SHIP_MODE = DimensionSpec("ship_mode", "ship_mode", "ship_mode")
REGION = DimensionSpec("region", "region_name", "region", parent="country", parent_source="country")
SUBCATEGORY = DimensionSpec("subcategory", "subcategory_name", "sub_category",
                            parent="category", parent_source="category")
CUSTOMER = DimensionSpec("customer", "customer_id", "customer_id",
                         attributes=(("customer_name", "customer_name"),),
                         parent="segment", parent_source="segment")
STATE = DimensionSpec("state", "state_name", "state", parent="region", parent_source="region")
PRODUCT = DimensionSpec("product", "product_id", "product_id",
                        attributes=(("product_name", "product_name"),),
                        parent="subcategory", parent_source="sub_category")
CITY = DimensionSpec("city", "postal_code", "postal_code",
                     attributes=(("city_name", "city"),),
                     parent="state", parent_source="state")

# Parent-first load order; dimensions within one level are independent.
LOAD_LEVELS: list[list[DimensionSpec]] = [
    [COUNTRY, CATEGORY, SEGMENT, SHIP_MODE],
    [REGION, SUBCATEGORY, CUSTOMER],
    [STATE, PRODUCT],
    [CITY],
]

DIMENSIONS: list[DimensionSpec] = [s for level in LOAD_LEVELS for s in level]
BY_NAME: dict[str, DimensionSpec] = {s.table: s for s in DIMENSIONS}
VERSIONED = [s for s in DIMENSIONS if s.versioned]

# Table order used in reports.
REPORT_ORDER = ["country", "region", "state", "city", "category", "subcategory",
                "product", "segment", "customer", "ship_mode"]

# Default calendar range of the date dimension.
CALENDAR_START = "2022-01-01"
CALENDAR_END = "2026-12-31"
