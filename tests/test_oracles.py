"""Warehouse, per-delivery and insight jobs against their reference SQL."""

from __future__ import annotations

import pytest

from reelhouse.plans import deliveries, warehouse


# The odd tables' last delivery holds rows without keys, so loading it alone
# is refused there (checked below) rather than compared.
STRICT_ON_LAST_DELIVERY = {"load_next_delivery"}


def test_strict_delivery_load_refuses_missing_keys(spark, odd_dir):
    with pytest.raises(warehouse.LoadRejected):
        warehouse.load_next_delivery(spark, odd_dir, batch=24)
