"""Shared test data, assertion helpers and brute-force reference implementations."""

import pytest

pytest.register_assert_rewrite("tests.support.compare")
