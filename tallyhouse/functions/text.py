"""Text expressions for names, matching and search."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, concat, lit, lower, regexp_extract_all

# A word is a maximal sequence of Unicode letters and numbers; any other character is a delimiter.
WORD_PATTERN = r"[\p{L}\p{N}]+"


def customer_name() -> Column:
    """Concatenate first and last name with a space, aliased as ``customer_name``."""
    return concat("first_name", lit(" "), "last_name").alias("customer_name")


def contains_text(column: str, substring: str) -> Column:
    """Check whether ``column`` contains the literal ``substring``, ignoring ASCII case only."""
    return col(column).rlike("(?i)" + re.escape(substring))


def tokens(text: Column | str) -> Column:
    """Tokenize ``text`` into lowercase words, in order. Null text yields an empty array."""
    return regexp_extract_all(lower(coalesce(text, lit(""))), lit(WORD_PATTERN), 0)


def tokenize_query(query: str) -> list[str]:
    """Return the sorted, distinct terms of a search query, using the same rules as ``tokens``."""
    return sorted(set(re.findall(r"[^\W_]+", query.lower())))
