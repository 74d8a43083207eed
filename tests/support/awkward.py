"""Generate a small synthetic marketplace dataset with frequent edge cases and invalid data.

IDs come from narrow ranges to produce broken foreign keys, key collisions and interdependent
requests. Keys are skewed: one ID per entity gets about a third of the references. Values lie on
the boundaries of the validation rules.
"""

import random
from datetime import date, timedelta
from decimal import Decimal

from tallyhouse import domain
from tallyhouse.changes.rules import REQUEST_TYPES
from tallyhouse.sources.csv_records import FILE_LAYOUTS
from tallyhouse.sources.schemas import CORE_TABLES, TABLE_BY_PRIMARY_KEY
from tests.support.tables import hours_after_start

ROW_COUNTS = {
    "categories": 5,
    "sellers": 9,
    "customers": 30,
    "products": 24,
    "inventory": 36,
    "order_headers": 70,
    "order_items": 150,
    "payments": 90,
    "shippings": 50,
}

ARGUMENTS_BY_REQUEST_TYPE = {
    "add_customer": "first_name last_name state address",
    "add_seller": "seller_name",
    "add_product": "product_name price cogs",
    "update_product": "product_name price cogs",
    "add_inventory": "quantity warehouse_id on_date",
    "restock_product": "quantity",
    "update_stock": "quantity",
    "add_order": "new_status on_date",
    "add_order_item": "quantity price",
    "process_payment": "payment_mode new_status on_date",
    "add_shipping": "new_status on_date return_date",
    "place_order": "quantity payment_mode",
    "return_product": "return_date",
}

EDGE_CASE_AMOUNTS = (
    "-3.10 0 0.01 1.25 9.99 9.99 49.99 50 100 100.01 150 300 99999999.99".split()
)

EDGE_CASE_VALUES = {
    "category_name": ["Produce", "Tea", "Tea", "Émaux", "(all)", "c" * 21],
    "seller_name": ["", " ", "Ox-Eye", "Ox-Eye", 'Bo "B", Ltd', "Mug", "ß" * 51],
    "first_name": ["Ana", "ana ", "Bo", "Zoë", "Kit", "", "🙂" * 20, "n" * 21],
    "last_name": ["Ito", "ITO", "Okoro", "O'Vale, Jr", " ", "", "Unknown"],
    "state": ["North", "north", "South", "Unknown", "(all states)", "s" * 101],
    "address": [
        "1 Elm",
        " 1 elm",
        '2 "Oak"\nRear',
        "3\\4 Ash\r",
        "Unknown",
        "",
        "a" * 256,
    ],
    "product_name": [
        *[f"Product_{number}" for number in range(30)],
        *[
            "Mug",
            "mug",
            "x_PRODUCT_product 9",
            "Byproduct",
            "Maß 🙂",
            "",
            "__",
            "p" * 51,
            "ab",
        ],
    ],
    "order_status": [*domain.ORDER_STATUSES, "Pending", "Pending", "pending"],
    "payment_status": [
        *domain.PAYMENT_STATUSES,
        "Completed",
        "Completed",
        "completed ",
    ],
    "payment_mode": [*domain.PAYMENT_MODES * 3, "Cash"],
    "delivery_status": [*domain.DELIVERY_STATUSES * 2, "Lost"],
    "new_status": [
        None,
        None,
        None,
        None,
        "Pending",
        "Delivered",
        "Completed",
        "Failed",
        "x",
    ],
    "quantity": [-1, 0, 1, 1, 1, 2, 2, 3, 5, 8, 20, 150],
    "stock": [-2, 0, 1, 10, 11, 30, 31, 60, 60, 90, 400],
    "warehouse_id": [1, 1, 2, 7],
}
EDGE_CASE_VALUES["old_quantity"] = EDGE_CASE_VALUES["quantity"]

# Synthetic CSV fields with deliberately malformed or borderline values.
EDGE_CASE_CSV_FIELDS = [
    *[
        "",
        '""',
        '"',
        'a"b',
        '"a"b',
        " 1",
        "+1",
        "1e3",
        "1.",
        ".5",
        "١",
        "-0",
        "007",
        "1,2",
    ],
    *[
        "1.005",
        "-0.004",
        "99999999.995",
        "2.4999999999999999999999999999999999999999999",
    ],
    *[
        "1234567890",
        "1" * 18,
        "1" * 19,
        "2025-02-30",
        "2025-1-05",
        "0000-01-01",
        "1500-03-01",
    ],
]


class MarketplaceGenerator:
    """Generate reproducible test tables from a random seed."""

    def __init__(self, seed: int) -> None:
        self._random = random.Random(seed)

    def tables(self) -> dict[str, list[dict]]:
        """Generate rows for all core and input tables, keyed by table name."""
        core_tables = {
            table: [self._row(table, key) for key in range(1, count + 1)]
            for table, count in ROW_COUNTS.items()
        }
        for row in core_tables["inventory"]:
            if row["product_id"] == 2:
                row["stock"] = abs(row["stock"]) + 45
        return {
            **core_tables,
            "requests": self._redelivered(
                [self._request(request_id) for request_id in range(700)]
            ),
            "row_changes": self._redelivered(
                [self._change(change_id) for change_id in range(300)]
            ),
            "csv_lines": self._csv_lines(),
            "documents": [self._document(doc_id) for doc_id in range(60)],
        }

    def _value(self, column: str):
        rng = self._random
        if column in TABLE_BY_PRIMARY_KEY:
            count = ROW_COUNTS[TABLE_BY_PRIMARY_KEY[column]]
            return 2 if rng.random() < 0.3 else rng.randint(1, count + 1 + count // 8)
        if column in EDGE_CASE_VALUES:
            return rng.choice(EDGE_CASE_VALUES[column])
        if column.endswith("_date"):
            days_back = rng.choice(
                [-40, -2, -1, 0, 0, 1, 150, 181, rng.randint(0, 200)]
            )
            return date(2025, 6, 30) - timedelta(days_back)
        return Decimal(rng.choice(EDGE_CASE_AMOUNTS))

    def _row(self, table: str, key: int | None = None) -> dict:
        key_column, *other_columns = CORE_TABLES[table].names
        return {
            key_column: key or self._value(key_column),
            **{name: self._value(name) for name in other_columns},
        }

    def _with_gaps(self, row: dict) -> dict:
        return {
            name: None if self._random.random() < 0.05 else value
            for name, value in row.items()
        }

    def _redelivered(self, rows: list[dict]) -> list[dict]:
        rows = rows + self._random.choices(rows, k=len(rows) // 8)
        self._random.shuffle(rows)
        return rows

    def _request(self, request_id: int) -> dict:
        rng = self._random
        request_type = rng.choice(
            [*REQUEST_TYPES, "add_order_item", *["place_order"] * 5]
        )
        columns = [
            *REQUEST_TYPES[request_type].ids,
            *ARGUMENTS_BY_REQUEST_TYPE.get(request_type, "").split(),
        ]
        arguments = {name: self._value(name) for name in columns}
        has_explicit_id = request_type in (
            "add_order",
            "add_order_item",
            "process_payment",
            "add_shipping",
        )
        if (
            has_explicit_id or request_type.startswith("remove")
        ) and rng.random() < 0.7:
            arguments[columns[0]] = ROW_COUNTS[
                TABLE_BY_PRIMARY_KEY[columns[0]]
            ] + rng.randint(1, 12) * (9 if has_explicit_id else 1)
        header = {
            "request_id": request_id,
            "requested_at": hours_after_start(rng.randint(0, 70)),
            "request_type": request_type,
        }
        return header | self._with_gaps(arguments)

    def _change(self, change_id: int) -> dict:
        rng = self._random
        table = rng.choice(["order_headers", "order_items", "inventory"])
        hour = rng.randint(0, 70)
        row = self._row(table)
        if table == "order_items":
            unchanged = rng.random() < 0.2
            for name in ("quantity", "total_price"):
                row[f"old_{name}"] = row[name] if unchanged else self._value(name)
        return self._with_gaps(row) | {
            "change_id": change_id,
            "changed_at": hours_after_start(hour),
            "published_at": hours_after_start(
                rng.choice([hour, hour // 24 * 24 + 47.99, hour // 24 * 24 + 48])
            ),
            "entity": table,
            "change_type": rng.choice(
                ["INSERT", "INSERT", "UPDATE", "UPDATE", "DELETE", "merge"]
            ),
        }

    def _csv_field(self, value) -> str:
        text = str(value)
        if self._random.random() < 0.06:
            return self._random.choice(EDGE_CASE_CSV_FIELDS)
        should_quote = "," in text or '"' in text or self._random.random() < 0.1
        return '"' + text.replace('"', '""') + '"' if should_quote else text

    def _csv_lines(self) -> list[dict]:
        lines = [
            ("notes", "notes.csv", 1, "note"),
            ("notes", "notes.csv", 2, "1,ignored"),
        ]
        for table, layout in FILE_LAYOUTS.items():
            for file_name in (f"{table}_1.csv", f"{table}_2.csv"):
                rows = [self._row(table) for _ in range(ROW_COUNTS[table])]
                raw_lines = [
                    ",".join(self._csv_field(row[field]) for field in layout)
                    for row in rows
                ]
                raw_lines = [",".join(layout), *raw_lines, "", ",".join(layout)]
                lines += [
                    (table, file_name, line_no, text)
                    for line_no, text in enumerate(raw_lines, start=1)
                ]
        columns = ("line_id", "entity", "file_name", "line_no", "raw_line")
        return [
            dict(zip(columns, (line_id, *line)))
            for line_id, line in enumerate(lines, start=1)
        ]

    def _document(self, doc_id: int) -> dict:
        words = [
            "License",
            "rights_reserved",
            "RIGHTS",
            "tion",
            "thre",
            "licensed",
            "été",
            "42",
            "—",
        ]
        text = " ".join(self._random.choices(words, k=self._random.randint(0, 14)))
        return {"doc_id": doc_id, "text": None if doc_id % 17 == 0 else text}
