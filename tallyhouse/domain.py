"""Domain constants shared by all jobs."""

from datetime import date

# As-of date of the stored tables. Every job that depends on it takes a ``today`` argument.
BUSINESS_DATE = date(2025, 6, 30)

# Allowed values for each enum column, in display order.
ORDER_STATUSES = ("Pending", "Shipped", "Delivered", "Cancelled")
PAYMENT_STATUSES = ("Completed", "Pending", "Failed")
PAYMENT_MODES = ("Credit Card", "Gift Card", "PayPal")
DELIVERY_STATUSES = ("Pending", "In Transit", "Delivered")

ENUM_SORT_ORDER = {
    "order_status": ORDER_STATUSES,
    "payment_status": PAYMENT_STATUSES,
    "payment_mode": PAYMENT_MODES,
    "delivery_status": DELIVERY_STATUSES,
}

# Order statuses indicating that the goods have left the warehouse.
DISPATCHED_STATUSES = ("Shipped", "Delivered")

# Maximum string length per column, in code points.
MAX_LENGTH = {
    "category_name": 20,
    "first_name": 20,
    "last_name": 20,
    "product_name": 50,
    "seller_name": 50,
    "state": 100,
    "address": 255,
}

# Default values for new rows.
UNKNOWN = "Unknown"
DEFAULT_WAREHOUSE_ID = 1
DEFAULT_PAYMENT_MODE = "Credit Card"
