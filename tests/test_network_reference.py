"""Network jobs against their reference SQL, on the regular and the odd tables."""

from __future__ import annotations

import pytest

from kestrel.plans import network_jobs
from kestrel.plans.network_sql import REFERENCE_SQL
from tests.compare import assert_same


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_matches_reference_sf001(spark, sf001, name):
    assert_same(getattr(network_jobs, name)(spark, sf001), REFERENCE_SQL[name], sf001)


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_matches_reference_odd(spark, odd, name):
    assert_same(getattr(network_jobs, name)(spark, odd), REFERENCE_SQL[name], odd)
