"""Explicit schemas for all tables. Schemas are never inferred from files."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

ID = LongType()
COUNT = LongType()
INT = IntegerType()
STRING = StringType()
DAY = DateType()
TIMESTAMP = TimestampType()
BOOLEAN = BooleanType()
PRICE = DecimalType(10, 2)
LINE_TOTAL = DecimalType(12, 2)
TOTAL = DecimalType(22, 2)


def _build_schema(**columns: DataType) -> StructType:
    return StructType([StructField(name, dtype) for name, dtype in columns.items()])


# The nine marketplace tables, parents before children. The first column is the primary key.
CORE_TABLES = {
    "categories": _build_schema(category_id=ID, category_name=STRING),
    "sellers": _build_schema(seller_id=ID, seller_name=STRING),
    "customers": _build_schema(
        customer_id=ID,
        first_name=STRING,
        last_name=STRING,
        state=STRING,
        address=STRING,
    ),
    "products": _build_schema(
        product_id=ID, product_name=STRING, price=PRICE, cogs=PRICE, category_id=ID
    ),
    "inventory": _build_schema(
        inventory_id=ID, product_id=ID, stock=INT, warehouse_id=ID, last_stock_date=DAY
    ),
    "order_headers": _build_schema(
        order_id=ID,
        order_date=DAY,
        customer_id=ID,
        seller_id=ID,
        product_id=ID,
        order_status=STRING,
    ),
    "order_items": _build_schema(
        order_item_id=ID,
        order_id=ID,
        product_id=ID,
        quantity=INT,
        price_per_unit=PRICE,
        total_price=LINE_TOTAL,
    ),
    "payments": _build_schema(
        payment_id=ID,
        order_id=ID,
        payment_date=DAY,
        payment_mode=STRING,
        payment_status=STRING,
    ),
    "shippings": _build_schema(
        shipping_id=ID,
        order_id=ID,
        shipping_date=DAY,
        return_date=DAY,
        delivery_status=STRING,
    ),
}

_REQUEST_COLUMNS = dict(
    request_id=ID,
    requested_at=TIMESTAMP,
    request_type=STRING,
    customer_id=ID,
    seller_id=ID,
    product_id=ID,
    category_id=ID,
    inventory_id=ID,
    warehouse_id=ID,
    order_id=ID,
    order_item_id=ID,
    payment_id=ID,
    shipping_id=ID,
    quantity=INT,
    price=PRICE,
    cogs=PRICE,
    payment_mode=STRING,
    new_status=STRING,
    on_date=DAY,
    return_date=DAY,
    product_name=STRING,
    seller_name=STRING,
    first_name=STRING,
    last_name=STRING,
    state=STRING,
    address=STRING,
)

# Maps each ID column to its link column, which references the request that inserted the row.
LINK_COLUMN_BY_KEY = {
    "customer_id": "customer_link",
    "seller_id": "seller_link",
    "product_id": "product_link",
    "inventory_id": "inventory_link",
    "order_id": "order_link",
}

# Raw inputs: write requests, the change feed, the lines of a CSV delivery and a text corpus.
INPUT_TABLES = {
    "requests": _build_schema(**_REQUEST_COLUMNS),
    "linked_requests": _build_schema(
        **_REQUEST_COLUMNS, **dict.fromkeys(LINK_COLUMN_BY_KEY.values(), ID)
    ),
    "row_changes": _build_schema(
        change_id=ID,
        changed_at=TIMESTAMP,
        published_at=TIMESTAMP,
        entity=STRING,
        change_type=STRING,
        order_id=ID,
        order_item_id=ID,
        inventory_id=ID,
        customer_id=ID,
        seller_id=ID,
        product_id=ID,
        warehouse_id=ID,
        order_date=DAY,
        order_status=STRING,
        quantity=INT,
        price_per_unit=PRICE,
        total_price=LINE_TOTAL,
        old_quantity=INT,
        old_total_price=LINE_TOTAL,
        stock=INT,
    ),
    "csv_lines": _build_schema(
        line_id=ID, entity=STRING, file_name=STRING, line_no=COUNT, raw_line=STRING
    ),
    "documents": _build_schema(doc_id=ID, text=STRING),
}

# Tables maintained by the jobs. Each reads as empty until it is first written.
DERIVED_TABLES = {
    "order_logs": _build_schema(
        log_id=ID,
        order_id=ID,
        action=STRING,
        old_status=STRING,
        new_status=STRING,
        changed_at=TIMESTAMP,
    ),
    "customer_counters": _build_schema(
        customer_id=ID, total_orders=COUNT, last_order_date=DAY
    ),
    "category_ledger": _build_schema(
        change_id=ID,
        category_id=ID,
        product_id=ID,
        quantity=COUNT,
        revenue=TOTAL,
        sale_date=DAY,
    ),
    "daily_revenue": _build_schema(order_date=DAY, orders=COUNT, revenue=TOTAL),
    "daily_sales_snapshot": _build_schema(
        snapshot_date=DAY,
        total_orders=COUNT,
        total_revenue=TOTAL,
        units_sold=COUNT,
        avg_order_value=TOTAL,
        new_customers=COUNT,
        top_category=STRING,
        captured_at=TIMESTAMP,
    ),
    "calendar_days": _build_schema(calendar_date=DAY),
    "request_outcomes": _build_schema(
        **_REQUEST_COLUMNS,
        outcome=STRING,
        total_price=TOTAL,
        stock_left=COUNT,
        units_returned=COUNT,
        ships_order=BOOLEAN,
        eligible=BOOLEAN,
    ),
    "csv_quarantine": _build_schema(
        line_id=ID,
        entity=STRING,
        file_name=STRING,
        line_no=COUNT,
        raw_line=STRING,
        outcome=STRING,
        reason=STRING,
    ),
    "order_change_log": _build_schema(
        change_id=ID,
        order_id=ID,
        action=STRING,
        old_status=STRING,
        new_status=STRING,
        changed_at=TIMESTAMP,
    ),
    "daily_order_activity": _build_schema(
        activity_date=DAY,
        inserts=COUNT,
        updates=COUNT,
        deletes=COUNT,
        late_changes=COUNT,
    ),
    "last_stock_writes": _build_schema(
        inventory_id=ID, changed_at=TIMESTAMP, change_id=ID
    ),
    "stock_quarantine": _build_schema(
        change_id=ID, changed_at=TIMESTAMP, inventory_id=ID, product_id=ID, stock=INT
    ),
    "order_statuses": _build_schema(
        order_id=ID, order_status=STRING, moved=BOOLEAN, first_paid_date=DAY
    ),
    "counted_orders": _build_schema(order_id=ID, order_date=DAY, cents=COUNT),
    "counted_days": _build_schema(order_date=DAY, orders=COUNT, revenue=TOTAL),
    "delivery_gaps": _build_schema(name=STRING, problem=STRING),
    "shipping_sources": _build_schema(shipping_id=ID, line_id=ID),
}

SCHEMAS = {**CORE_TABLES, **INPUT_TABLES, **DERIVED_TABLES}


def get_primary_key(table: str) -> str:
    """Return the name of the primary key column of ``table``."""
    return SCHEMAS[table].names[0]


# Maps each ID column to the core table it identifies, whether used as a primary or foreign key.
TABLE_BY_PRIMARY_KEY = {get_primary_key(table): table for table in CORE_TABLES}

# Stock sums and line totals computed from requests can overflow the input types, so a store
# always writes these core table columns with a wider type, regardless of their values.
WIDENED_COLUMNS = {"stock": COUNT, "total_price": TOTAL}
