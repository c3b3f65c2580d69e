"""Test suite for duebook."""

import pytest

pytest.register_assert_rewrite("tests.compare")
