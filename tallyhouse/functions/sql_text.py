"""SQL string builders for rules that are declared as constants before a SparkSession exists."""

from collections.abc import Iterable


def quoted(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def is_in(expr: str, values: Iterable[str]) -> str:
    """Build an IN predicate that tests ``expr`` against the strings in ``values``."""
    return f"({expr} IN ({', '.join(map(quoted, values))}))"


def any_null(*exprs: str) -> str:
    """Build a predicate that is true if any of ``exprs`` is null."""
    return " OR ".join(f"{expr} IS NULL" for expr in exprs)


def case_when(cases: Iterable[tuple[str, str]], otherwise: str = "NULL") -> str:
    """Build a CASE expression from ordered (condition, value) pairs."""
    branches = " ".join(f"WHEN {condition} THEN {value}" for condition, value in cases)
    return f"CASE {branches} ELSE {otherwise} END"
