"""Schema constraints. Parquet does not enforce them, so loads and audits validate them."""

from dataclasses import dataclass
from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallyhouse import domain
from tallyhouse.functions.money import to_money
from tallyhouse.functions.sql_text import is_in
from tallyhouse.operators.joins import bitmap_anti_join
from tallyhouse.sources.schemas import CORE_TABLES, TABLE_BY_PRIMARY_KEY
from tallyhouse.sources.shop import Shop

NON_NEGATIVE_COLUMNS = ("price", "cogs", "stock", "price_per_unit", "total_price")
NON_EMPTY_COLUMNS = ("first_name", "last_name")
NULLABLE_COLUMNS = ("return_date",)
ALLOWED_VALUES = {
    "order_status": domain.ORDER_STATUSES,
    "payment_status": domain.PAYMENT_STATUSES,
    "payment_mode": domain.PAYMENT_MODES,
    "delivery_status": domain.DELIVERY_STATUSES,
}

# Unique constraints in addition to each table's primary key.
UNIQUE_KEYS = {
    "categories": ("category_name",),
    "products": ("product_name",),
    "order_items": ("order_id", "product_id"),
}

# Maximum allowed difference between a line's total and its quantity times unit price.
LINE_TOTAL_TOLERANCE = Decimal("0.01")


@dataclass(frozen=True)
class ValueRule:
    """A validation rule for one column; ``broken`` is the SQL condition that matches violations."""

    name: str
    column: str
    broken: str


def too_long(*columns: str) -> str:
    """Return a SQL condition for any of ``columns`` exceeding its maximum length in code points."""
    return " OR ".join(
        f"length({name}) > {domain.MAX_LENGTH[name]}" for name in columns
    )


def get_value_rules(table: str, today: date) -> list[ValueRule]:
    """Return the row-level validation rules that apply to ``table``."""
    rules = [
        *[ValueRule("negative", name, f"{name} < 0") for name in NON_NEGATIVE_COLUMNS],
        ValueRule("not_positive", "quantity", "quantity < 1"),
        *[ValueRule("empty", name, f"{name} = ''") for name in NON_EMPTY_COLUMNS],
        *[ValueRule("too_long", name, too_long(name)) for name in domain.MAX_LENGTH],
        *[
            ValueRule("not_listed", name, f"NOT {is_in(name, values)}")
            for name, values in ALLOWED_VALUES.items()
        ],
        ValueRule("future", "order_date", f"order_date > DATE '{today.isoformat()}'"),
        ValueRule("before_shipping", "return_date", "return_date < shipping_date"),
    ]
    return [rule for rule in rules if rule.column in CORE_TABLES[table].names]


def get_foreign_keys(table: str) -> list[str]:
    """Return the foreign key columns of ``table``."""
    return [
        name for name in CORE_TABLES[table].names[1:] if name in TABLE_BY_PRIMARY_KEY
    ]


def find_orphan_rows(shop: Shop, table: str, reference: str) -> DataFrame:
    """Return the rows of ``table`` whose foreign key ``reference`` has no matching parent row."""
    return bitmap_anti_join(
        shop.read(table), shop.read(TABLE_BY_PRIMARY_KEY[reference]), reference
    )


def line_total_difference() -> Column:
    """Return a line's stored total minus its quantity times unit price."""
    return to_money(col("total_price") - col("quantity") * col("price_per_unit"))


def has_line_total_mismatch() -> Column:
    """Return a condition that matches lines whose total is off by more than the tolerance."""
    return F.abs(line_total_difference()) > LINE_TOTAL_TOLERANCE
