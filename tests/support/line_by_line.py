"""Sequential, pure-Python reference CSV loader used to verify the Spark loads."""

from datetime import date
from decimal import ROUND_HALF_UP, Context, Decimal

from tallyhouse.domain import BUSINESS_DATE, MAX_LENGTH
from tallyhouse.quality.rules import ALLOWED_VALUES, UNIQUE_KEYS
from tallyhouse.sources.csv_records import FILE_LAYOUTS
from tallyhouse.sources.schemas import CORE_TABLES


def _parse_fields(line: str) -> list[str | None]:
    raw_fields = [""]
    for char in line:
        if char == "," and raw_fields[-1].count('"') % 2 == 0:
            raw_fields.append("")
        else:
            raw_fields[-1] += char
    fields = []
    for raw_field in raw_fields:
        unquoted = raw_field[1:-1].replace('""', '"')
        if '"' in raw_field and raw_field != '"' + unquoted.replace('"', '""') + '"':
            raise ValueError(raw_field)
        fields.append(unquoted if '"' in raw_field else raw_field or None)
    return fields


def _validate_digits(text: str, max_digits: int = 1000) -> None:
    if not (text.isascii() and text.isdigit() and len(text) <= max_digits):
        raise ValueError(text)


def _value(text: str | None, dtype):
    type_name = dtype.typeName()
    if text is None or type_name == "string":
        return text
    if type_name == "date":
        if date.fromisoformat(text).isoformat() != text:
            raise ValueError(text)
        return date.fromisoformat(text)
    if type_name != "decimal":
        _validate_digits(text.removeprefix("-"), 18 if type_name == "long" else 9)
        return int(text)
    for part in text.removeprefix("-").split(".", 1):
        _validate_digits(part)
    amount = Decimal(text).quantize(Decimal("0.01"), ROUND_HALF_UP, Context(prec=2000))
    if abs(amount) >= 10 ** (dtype.precision - 2):
        raise ValueError(text)
    return amount


def _is_valid(row: dict) -> bool:
    if any(value is None for name, value in row.items() if name != "return_date"):
        return False
    non_negative_columns = ("price", "cogs", "stock", "price_per_unit", "total_price")
    return (
        all(row.get(name, 0) >= 0 for name in non_negative_columns)
        and row.get("quantity", 1) >= 1
        and "" not in (row.get("first_name"), row.get("last_name"))
        and all(
            len(row.get(name, "")) <= max_length
            for name, max_length in MAX_LENGTH.items()
        )
        and all(
            row.get(name, allowed[0]) in allowed
            for name, allowed in ALLOWED_VALUES.items()
        )
        and row.get("order_date", BUSINESS_DATE) <= BUSINESS_DATE
        and (not row.get("return_date") or row["return_date"] >= row["shipping_date"])
    )


def classify_lines(lines: list[dict], table: str) -> list[tuple[int, str, dict | None]]:
    """Return the line ID, outcome and typed row for each record of ``table``, in line order."""
    schema = CORE_TABLES[table]
    seen_keys = set()
    results = []
    for line in sorted(lines, key=lambda line: line["line_id"]):
        if line["entity"] != table or line["line_no"] == 1:
            continue
        try:
            fields = dict(
                zip(FILE_LAYOUTS[table], _parse_fields(line["raw_line"]), strict=True)
            )
            row = {
                c.name: _value(fields.get(c.name, "Unknown"), c.dataType)
                for c in schema
            }
        except ValueError:
            results.append((line["line_id"], "malformed", None))
            continue
        outcome = "invalid"
        if _is_valid(row):
            key_columns = [schema.names[:1], UNIQUE_KEYS.get(table, schema.names[:1])]
            keys = {
                tuple((name, row[name]) for name in columns) for columns in key_columns
            }
            outcome = "duplicate" if keys & seen_keys else "loaded"
            seen_keys |= keys
        results.append((line["line_id"], outcome, row))
    return results


def get_loaded_rows(lines: list[dict], table: str) -> list[dict]:
    """Return the valid, deduplicated rows of ``table``, each with its ``line_id``."""
    results = classify_lines(lines, table)
    return [
        {**row, "line_id": line_id}
        for line_id, outcome, row in results
        if outcome == "loaded"
    ]
