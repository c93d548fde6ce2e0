"""Further jobs against their reference SQL."""

from __future__ import annotations

import pytest

from fraudlens.plans import identity_jobs, more_sql as M
from tests.compare import assert_same_rows_sql


def test_auth_normalize_matches_sql(spark, sf01):
    assert assert_same_rows_sql(identity_jobs.auth_normalize(spark, sf01), M.AUTH_NORMALIZE_SQL, sf01) > 0
