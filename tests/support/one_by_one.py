"""Reference model that replays write requests sequentially to verify the set-based jobs."""

from collections.abc import Collection
from types import SimpleNamespace

from tallyhouse.sources.schemas import CORE_TABLES, LINK_COLUMN_BY_KEY, get_primary_key
from tests.support.tables import read_table

PAYMENT_MODES = ("Credit Card", "Gift Card", "PayPal")


class RequestRejectedError(Exception):
    """Raised when a request is rejected without changing data. The message is its outcome."""


def require(condition, rejection_reason: str) -> None:
    if not condition:
        raise RequestRejectedError(rejection_reason)


def default_if_none(value, default):
    return default if value is None else value


class SequentialReplayModel:
    """In-memory table state after replaying a folder's requests of ``types`` (all by default)."""

    def __init__(
        self,
        folder: str,
        types: Collection[str] | None = None,
        include_linked: bool = False,
    ) -> None:
        self.tables = {
            table: {
                row[get_primary_key(table)]: row for row in read_table(folder, table)
            }
            for table in CORE_TABLES
        }
        self.highest = {
            table: max(rows, default=0) for table, rows in self.tables.items()
        }
        self.outcomes = {}
        self.units_returned = {}
        self.counters = {}
        self.order_logs = []
        self.ledger = []
        self.added = {}
        logs = ["requests", "linked_requests"] if include_linked else ["requests"]
        requests_by_id = {
            row["request_id"]: row for log in logs for row in read_table(folder, log)
        }
        for row in sorted(
            requests_by_id.values(), key=lambda r: (r["requested_at"], r["request_id"])
        ):
            if types is None or row["request_type"] in types:
                for key_column, link_column in LINK_COLUMN_BY_KEY.items():
                    if row.get(link_column) is not None:
                        row[key_column] = self.added.get((row[link_column], key_column))
                self.request_id = row["request_id"]
                req = SimpleNamespace(**row, day=row["requested_at"].date())
                try:
                    outcome = (
                        getattr(self, req.request_type, self.other)(req) or "added"
                    )
                except RequestRejectedError as error:
                    outcome = str(error)
                self.outcomes[req.request_id] = outcome

    def has(self, table, key):
        return key in self.tables[table]

    def rows(self, table, **filters):
        return [
            row for row in self.tables[table].values() if filters.items() <= row.items()
        ]

    def insert(self, table, key, *values):
        key = default_if_none(key, self.highest[table] + 1)
        self.highest[table] = max(self.highest[table], key)
        if not self.has(table, key):
            self.added[self.request_id, get_primary_key(table)] = key
        self.tables[table][key] = dict(zip(CORE_TABLES[table].names, (key, *values)))
        return key

    def remove(self, table, key, *child_tables):
        require(
            not any(
                self.rows(child, **{get_primary_key(table): key})
                for child in child_tables
            ),
            "in_use",
        )
        require(self.tables[table].pop(key, None), "not_found")
        return "removed"

    def set_status(self, req, order_id, status):
        order = self.tables["order_headers"][order_id]
        self.order_logs.append(
            (order_id, "UPDATE", order["order_status"], status, req.requested_at)
        )
        order["order_status"] = status

    def move_stock(self, req, product_id, stock_delta):
        for row in self.rows("inventory", product_id=product_id):
            row.update(stock=row["stock"] + stock_delta, last_stock_date=req.day)

    def new_order(self, req, order_id, order_date, status):
        order_id = self.insert(
            "order_headers",
            order_id,
            order_date,
            req.customer_id,
            req.seller_id,
            req.product_id,
            status,
        )
        self.order_logs.append((order_id, "INSERT", None, status, req.requested_at))
        order_count, last_order_date = self.counters.get(
            req.customer_id, (0, order_date)
        )
        self.counters[req.customer_id] = (
            order_count + 1,
            max(order_date, last_order_date),
        )
        return order_id

    def new_line(self, req, order_item_id, order_id, price):
        total = req.quantity * price
        self.insert(
            "order_items",
            order_item_id,
            order_id,
            req.product_id,
            req.quantity,
            price,
            total,
        )
        category_id = self.tables["products"][req.product_id]["category_id"]
        self.ledger.append(
            (None, category_id, req.product_id, req.quantity, total, req.day)
        )

    def new_payment(self, req, payment_id, order_id, payment_date, status):
        self.insert(
            "payments",
            payment_id,
            order_id,
            payment_date,
            default_if_none(req.payment_mode, PAYMENT_MODES[0]),
            status,
        )
        is_pending = self.tables["order_headers"][order_id]["order_status"] == "Pending"
        if status == "Completed" and is_pending:
            self.set_status(req, order_id, "Shipped")

    def other(self, req):
        return "unknown_type"

    def add_customer(self, req):
        values = (
            req.first_name,
            req.last_name,
            default_if_none(req.state, "Unknown"),
            default_if_none(req.address, "Unknown"),
        )
        require(req.first_name and req.last_name, "missing_name")
        require(
            all(
                len(value) <= max_length
                for value, max_length in zip(values, (20, 20, 100, 255))
            ),
            "too_long",
        )
        self.insert("customers", None, *values)

    def add_seller(self, req):
        require(req.seller_name is not None, "missing_name")
        require(len(req.seller_name) <= 50, "too_long")
        self.insert("sellers", None, req.seller_name)

    def add_product(self, req):
        require(
            req.product_name and None not in (req.price, req.cogs, req.category_id),
            "missing_field",
        )
        require(min(req.price, req.cogs) >= 0, "negative_amount")
        require(req.price >= req.cogs, "below_cost")
        require(len(req.product_name) <= 50, "name_too_long")
        require(self.has("categories", req.category_id), "unknown_category")
        require(
            not self.rows("products", product_name=req.product_name), "duplicate_name"
        )
        self.insert(
            "products", None, req.product_name, req.price, req.cogs, req.category_id
        )

    def update_product(self, req):
        values = (
            req.product_id,
            req.product_name,
            req.price,
            req.cogs,
            req.category_id,
        )
        require(None not in values, "missing_field")
        require(min(req.price, req.cogs) >= 0, "negative_amount")
        require(len(req.product_name) <= 50, "name_too_long")
        require(self.has("products", req.product_id), "unknown_product")
        require(self.has("categories", req.category_id), "unknown_category")
        same_name_ids = [
            row["product_id"]
            for row in self.rows("products", product_name=req.product_name)
        ]
        require(not same_name_ids or req.product_id in same_name_ids, "duplicate_name")
        self.insert("products", *values)
        return "updated"

    def add_inventory(self, req):
        require(default_if_none(req.quantity, -1) >= 0, "bad_stock")
        require(self.has("products", req.product_id), "unknown_product")
        warehouse_and_date = default_if_none(req.warehouse_id, 1), default_if_none(
            req.on_date, req.day
        )
        self.insert(
            "inventory", None, req.product_id, req.quantity, *warehouse_and_date
        )

    def restock_product(self, req, least=1):
        require(None not in (req.product_id, req.quantity), "missing_field")
        require(req.quantity >= least, "bad_quantity")
        require(self.rows("inventory", product_id=req.product_id), "no_inventory")
        self.move_stock(req, req.product_id, req.quantity)
        return "updated"

    def update_stock(self, req):
        self.restock_product(req, least=0)
        for row in self.rows("inventory", product_id=req.product_id):
            row["stock"] = req.quantity
        return "updated"

    def remove_customer(self, req):
        return self.remove("customers", req.customer_id, "order_headers")

    def remove_seller(self, req):
        return self.remove("sellers", req.seller_id, "order_headers")

    def remove_product(self, req):
        return self.remove(
            "products", req.product_id, "order_headers", "order_items", "inventory"
        )

    def remove_inventory(self, req):
        return self.remove("inventory", req.inventory_id)

    def add_order(self, req):
        status = default_if_none(req.new_status, "Pending")
        order_date = default_if_none(req.on_date, req.day)
        foreign_keys = {
            "customers": req.customer_id,
            "sellers": req.seller_id,
            "products": req.product_id,
        }
        require(
            status in ("Pending", "Shipped", "Delivered", "Cancelled"), "bad_status"
        )
        require(None not in (req.order_id, *foreign_keys.values()), "missing_field")
        require(order_date <= req.day, "future_date")
        require(
            all(self.has(*reference) for reference in foreign_keys.items()),
            "unknown_reference",
        )
        require(not self.has("order_headers", req.order_id), "duplicate_id")
        self.new_order(req, req.order_id, order_date, status)

    def add_order_item(self, req):
        values = (
            req.order_item_id,
            req.order_id,
            req.product_id,
            req.quantity,
            req.price,
        )
        require(None not in values, "missing_field")
        require(req.quantity >= 1, "bad_quantity")
        require(0 <= req.quantity * req.price < 10**10, "bad_price")
        references_exist = self.has("order_headers", req.order_id) and self.has(
            "products", req.product_id
        )
        require(references_exist, "unknown_reference")
        require(not self.has("order_items", req.order_item_id), "duplicate_id")
        duplicate_items = self.rows(
            "order_items", order_id=req.order_id, product_id=req.product_id
        )
        require(not duplicate_items, "duplicate_product")
        self.new_line(req, req.order_item_id, req.order_id, req.price)

    def process_payment(self, req):
        status = default_if_none(req.new_status, "Completed")
        require(status in ("Completed", "Pending", "Failed"), "bad_value")
        require(req.payment_mode in (None, *PAYMENT_MODES), "bad_value")
        require(None not in (req.payment_id, req.order_id), "missing_field")
        require(self.has("order_headers", req.order_id), "unknown_order")
        require(not self.has("payments", req.payment_id), "duplicate_id")
        self.new_payment(
            req,
            req.payment_id,
            req.order_id,
            default_if_none(req.on_date, req.day),
            status,
        )

    def add_shipping(self, req):
        status = default_if_none(req.new_status, "Pending")
        shipping_date = default_if_none(req.on_date, req.day)
        require(status in ("Pending", "In Transit", "Delivered"), "bad_status")
        require(
            default_if_none(req.return_date, shipping_date) >= shipping_date,
            "return_before_shipping",
        )
        require(None not in (req.shipping_id, req.order_id), "missing_field")
        require(self.has("order_headers", req.order_id), "unknown_order")
        require(not self.has("shippings", req.shipping_id), "duplicate_id")
        self.insert(
            "shippings",
            req.shipping_id,
            req.order_id,
            shipping_date,
            req.return_date,
            status,
        )

    def place_order(self, req):
        stock_levels = [
            row["stock"] for row in self.rows("inventory", product_id=req.product_id)
        ]
        require(req.payment_mode in (None, *PAYMENT_MODES), "bad_payment_mode")
        require(default_if_none(req.quantity, 0) >= 1, "bad_quantity")
        require(self.has("products", req.product_id), "unknown_product")
        require(stock_levels, "no_inventory")
        require(min(stock_levels) >= req.quantity, "insufficient_stock")
        require(self.has("customers", req.customer_id), "unknown_customer")
        require(self.has("sellers", req.seller_id), "unknown_seller")
        order_id = self.new_order(req, None, req.day, "Pending")
        self.new_line(
            req, None, order_id, self.tables["products"][req.product_id]["price"]
        )
        self.move_stock(req, req.product_id, -req.quantity)
        self.new_payment(req, None, order_id, req.day, "Completed")
        self.insert("shippings", None, order_id, req.day, None, "Pending")
        return "placed"

    def cancel_order(self, req):
        require(self.has("order_headers", req.order_id), "unknown_order")
        self.set_status(req, req.order_id, "Cancelled")
        return "marked"

    def cancel_and_restock(self, req):
        require(self.has("order_headers", req.order_id), "unknown_order")
        status = self.tables["order_headers"][req.order_id]["order_status"]
        require(status not in ("Cancelled", "Delivered"), f"already_{status.lower()}")
        self.set_status(req, req.order_id, "Cancelled")
        self.units_returned[req.request_id] = 0
        for item in self.rows("order_items", order_id=req.order_id):
            if self.rows("inventory", product_id=item["product_id"]):
                self.move_stock(req, item["product_id"], item["quantity"])
                self.units_returned[req.request_id] += item["quantity"]
        return "cancelled"

    def return_product(self, req):
        return_date = default_if_none(req.return_date, req.day)
        shipments = self.rows("shippings", order_id=req.order_id)
        require(shipments, "no_shipment")
        require(
            all(row["shipping_date"] <= return_date for row in shipments),
            "return_before_shipping",
        )
        for row in shipments:
            row.update(return_date=return_date, delivery_status="Delivered")
        return "returned"
