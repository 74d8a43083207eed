"""Arguments, defaults and validation rules for each request type.

Rejection rules are SQL predicates over the request's arguments and the table state at the point
when the request is applied. Jobs supply that state as columns:

``<id column>_exists``  the referenced row exists
``name_taken``          another product has the requested name
``line_exists``         the order already has a line item for the product
``in_use``              the row to be deleted is still referenced
``stocked``             the product has an inventory row
``available``           the minimum stock across the product's inventory rows
``current_status``      the order's status
``last_shipped``        the order's latest shipping date, or null if it has no shipments
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse import domain
from tallyhouse.functions.dates import utc_day
from tallyhouse.functions.sql_text import any_null, case_when, is_in, quoted
from tallyhouse.quality.rules import too_long

# The order in which requests are applied.
REQUEST_ORDER = ("requested_at", "request_id")

# Exclusive upper bound on the total that a line item can store.
LINE_TOTAL_LIMIT = 10_000_000_000

# Foreign key columns of an order.
ENTITY_ID_COLUMNS = ("customer_id", "seller_id", "product_id")

# Primary key column for each type of delete request.
DELETE_KEY_BY_TYPE = {
    "remove_customer": "customer_id",
    "remove_seller": "seller_id",
    "remove_product": "product_id",
    "remove_inventory": "inventory_id",
}


@dataclass(frozen=True)
class RequestType:
    """Id columns and outcome rules of a request type: first matching rejection, else success."""

    ids: tuple[str, ...]
    success: str
    refusals: dict[str, str]


def _request_type(*id_cols: str, success: str, **rejection_rules: str) -> RequestType:
    return RequestType(id_cols, success, rejection_rules)


REQUEST_TYPES = {
    "add_customer": _request_type(
        missing_name="coalesce(first_name, '') = '' OR coalesce(last_name, '') = ''",
        too_long=too_long("first_name", "last_name", "state", "address"),
        success="added",
    ),
    "add_seller": _request_type(
        missing_name=any_null("seller_name"),
        too_long=too_long("seller_name"),
        success="added",
    ),
    "add_product": _request_type(
        "category_id",
        missing_field=any_null(
            "nullif(product_name, '')", "price", "cogs", "category_id"
        ),
        negative_amount="price < 0 OR cogs < 0",
        below_cost="price < cogs",
        name_too_long=too_long("product_name"),
        unknown_category="NOT category_id_exists",
        duplicate_name="name_taken",
        success="added",
    ),
    "update_product": _request_type(
        "product_id",
        "category_id",
        missing_field=any_null(
            "product_id", "product_name", "price", "cogs", "category_id"
        ),
        negative_amount="price < 0 OR cogs < 0",
        name_too_long=too_long("product_name"),
        unknown_product="NOT product_id_exists",
        unknown_category="NOT category_id_exists",
        duplicate_name="name_taken",
        success="updated",
    ),
    "add_inventory": _request_type(
        "product_id",
        bad_stock="quantity IS NULL OR quantity < 0",
        unknown_product="NOT product_id_exists",
        success="added",
    ),
    "restock_product": _request_type(
        "product_id",
        missing_field=any_null("product_id", "quantity"),
        bad_quantity="quantity < 1",
        no_inventory="NOT stocked",
        success="updated",
    ),
    "update_stock": _request_type(
        "product_id",
        missing_field=any_null("product_id", "quantity"),
        bad_quantity="quantity < 0",
        no_inventory="NOT stocked",
        success="updated",
    ),
    **{
        name: _request_type(
            key, in_use="in_use", not_found=f"NOT {key}_exists", success="removed"
        )
        for name, key in DELETE_KEY_BY_TYPE.items()
    },
    "add_order": _request_type(
        "order_id",
        *ENTITY_ID_COLUMNS,
        bad_status="NOT " + is_in("new_status", domain.ORDER_STATUSES),
        missing_field=any_null("order_id", *ENTITY_ID_COLUMNS),
        future_date="on_date > request_day",
        unknown_reference="NOT (customer_id_exists AND seller_id_exists AND product_id_exists)",
        duplicate_id="order_id_exists",
        success="added",
    ),
    "add_order_item": _request_type(
        "order_item_id",
        "order_id",
        "product_id",
        missing_field=any_null(
            "order_item_id", "order_id", "product_id", "quantity", "price"
        ),
        bad_quantity="quantity < 1",
        bad_price=f"price < 0 OR quantity * price >= {LINE_TOTAL_LIMIT}",
        unknown_reference="NOT (order_id_exists AND product_id_exists)",
        duplicate_id="order_item_id_exists",
        duplicate_product="line_exists",
        success="added",
    ),
    "process_payment": _request_type(
        "payment_id",
        "order_id",
        bad_value=(
            f"NOT {is_in('new_status', domain.PAYMENT_STATUSES)} "
            f"OR NOT {is_in('payment_mode', domain.PAYMENT_MODES)}"
        ),
        missing_field=any_null("payment_id", "order_id"),
        unknown_order="NOT order_id_exists",
        duplicate_id="payment_id_exists",
        success="added",
    ),
    "add_shipping": _request_type(
        "shipping_id",
        "order_id",
        bad_status="NOT " + is_in("new_status", domain.DELIVERY_STATUSES),
        return_before_shipping="return_date < on_date",
        missing_field=any_null("shipping_id", "order_id"),
        unknown_order="NOT order_id_exists",
        duplicate_id="shipping_id_exists",
        success="added",
    ),
    "place_order": _request_type(
        *ENTITY_ID_COLUMNS,
        bad_payment_mode="NOT " + is_in("payment_mode", domain.PAYMENT_MODES),
        bad_quantity="quantity IS NULL OR quantity < 1",
        unknown_product="NOT product_id_exists",
        no_inventory="NOT stocked",
        insufficient_stock="available < quantity",
        unknown_customer="NOT customer_id_exists",
        unknown_seller="NOT seller_id_exists",
        success="placed",
    ),
    "cancel_order": _request_type(
        "order_id",
        unknown_order="NOT order_id_exists",
        success="marked",
    ),
    "cancel_and_restock": _request_type(
        "order_id",
        unknown_order="NOT order_id_exists",
        already_cancelled="current_status = 'Cancelled'",
        already_delivered="current_status = 'Delivered'",
        success="cancelled",
    ),
    "return_product": _request_type(
        "order_id",
        no_shipment=any_null("last_shipped"),
        return_before_shipping="return_date < last_shipped",
        success="returned",
    ),
}

SUCCESS_OUTCOMES = sorted(
    {request_type.success for request_type in REQUEST_TYPES.values()}
)

# Default SQL expressions for optional arguments, keyed by argument and then by request type.
DEFAULTS = {
    "new_status": {
        "add_order": "'Pending'",
        "add_shipping": "'Pending'",
        "process_payment": "'Completed'",
    },
    "payment_mode": dict.fromkeys(
        ("place_order", "process_payment"), quoted(domain.DEFAULT_PAYMENT_MODE)
    ),
    "on_date": dict.fromkeys(
        ("add_inventory", "add_order", "process_payment", "add_shipping"), "request_day"
    ),
    "return_date": {"return_product": "request_day"},
    "warehouse_id": {"add_inventory": str(domain.DEFAULT_WAREHOUSE_ID)},
    "state": {"add_customer": quoted(domain.UNKNOWN)},
    "address": {"add_customer": quoted(domain.UNKNOWN)},
}


def get_types_with_key(key: str) -> list[str]:
    """Return the request types that take the id column ``key`` as an argument."""
    return [
        name for name, request_type in REQUEST_TYPES.items() if key in request_type.ids
    ]


def is_type_sql(*request_types: str) -> str:
    """Return a SQL predicate matching the given request types, or all types if none are given."""
    return is_in("request_type", request_types) if request_types else "true"


def succeeded_sql(*request_types: str) -> str:
    """Return a SQL predicate combining ``is_type_sql`` with a successful ``outcome``."""
    return f"{is_type_sql(*request_types)} AND {is_in('outcome', SUCCESS_OUTCOMES)}"


def is_type(*request_types: str) -> Column:
    """Return ``is_type_sql`` as a Column expression."""
    return F.expr(is_type_sql(*request_types))


def succeeded(*request_types: str) -> Column:
    """Return ``succeeded_sql`` as a Column expression."""
    return F.expr(succeeded_sql(*request_types))


def _case_by_type(expr_by_type: dict[str, str], otherwise: str = "NULL") -> str:
    cases = [
        (f"request_type = {quoted(name)}", expr) for name, expr in expr_by_type.items()
    ]
    return case_when(cases, otherwise)


def evaluate_outcome(*request_types: str) -> Column:
    """Build the outcome expression for the given request types; others yield 'unknown_type'."""
    outcome_by_type = {}
    for name in request_types:
        rules = REQUEST_TYPES[name]
        rejection_cases = [
            (condition, quoted(reason)) for reason, condition in rules.refusals.items()
        ]
        outcome_by_type[name] = case_when(rejection_cases, quoted(rules.success))
    return F.expr(_case_by_type(outcome_by_type, "'unknown_type'"))


def with_defaults(requests_df: DataFrame) -> DataFrame:
    """Add ``request_day``, the request's UTC date, and fill missing arguments with defaults."""
    input_exprs = {
        name: name if name in requests_df.columns else "NULL" for name in DEFAULTS
    }
    filled_exprs = {
        name: F.expr(f"coalesce({input_exprs[name]}, {_case_by_type(DEFAULTS[name])})")
        for name in DEFAULTS
    }
    return requests_df.withColumn("request_day", utc_day("requested_at")).withColumns(
        filled_exprs
    )
