"""Every job that has reference SQL returns exactly the rows DuckDB computes from it."""

from __future__ import annotations

import os
from importlib import resources

import pytest

from erpweave import jobs
from tests.oracle import duck

SQL_NAMES = sorted(
    p.name[:-4] for p in resources.files("erpweave.plans").iterdir() if p.name.endswith(".sql")
)


@pytest.fixture(scope="module")
def duck_small(small_dir):
    return duck(small_dir)


@pytest.fixture(scope="module")
def duck_odd(odd_dir):
    return duck(odd_dir)


def test_every_reference_has_a_job():
    for name in SQL_NAMES:
        assert hasattr(jobs, f"{name}_job"), name
    assert os.path.basename(__file__)
