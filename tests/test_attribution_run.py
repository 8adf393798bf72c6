"""Tests for end-to-end attribution runs, date range reruns and backfills."""

from __future__ import annotations

import pytest
from touchledger.plans.backfill import backfill


def test_backfill_requires_strictly_ascending_boundaries(shop_store):
    with pytest.raises(ValueError, match="ascend"):
        backfill(shop_store, ["2023-09-03", "2023-09-03 00:00:00"])
