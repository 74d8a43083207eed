"""Test helpers: small tables, result comparison and brute-force reference implementations."""

import pytest

pytest.register_assert_rewrite("tests.support.results")
