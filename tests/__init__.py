import pytest

pytest.register_assert_rewrite("tests.independent_checks", "tests.support")
