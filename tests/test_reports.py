"""Tests for report parameters, persisted output and query plan scans."""

from datetime import date

import pytest

from tallyhouse.definitions import sql_definitions
from tallyhouse.jobs import JOBS
from tallyhouse.sources.schemas import CORE_TABLES
from tests.support.results import assert_same_rows
from tests.support.tables import read_table

DEFINITIONS = sql_definitions()
DAY = date(2025, 3, 1)


@pytest.mark.parametrize("tables", ["awkward_dir", "empty_dir"])
def test_catalog_describes_every_column(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    expected = []
    for table, schema in CORE_TABLES.items():
        rows = read_table(data_dir, table)
        for position, column in enumerate(schema, start=1):
            values = [row[column.name] for row in rows if row[column.name] is not None]
            counts = len(rows), len(rows) - len(values), len(set(values))
            min_max = [
                str(agg_func(values)) if values else None for agg_func in (min, max)
            ]
            data_type = column.dataType.simpleString()
            expected.append(
                (table, column.name, position, data_type, *counts, *min_max)
            )
    assert_same_rows(JOBS["table_catalog"](spark, data_dir), expected)
