"""Cleaning audits match their reference SQL."""

from __future__ import annotations

import pytest

from tests.compare import assert_frames_match, duck
from veracity.operators import audit
from veracity.plans import explore as jobs


@pytest.mark.parametrize("name,sql", [("subject_mapping_audit", audit.SUBJECT_MAPPING_AUDIT_SQL), ("date_format_audit", audit.DATE_FORMAT_AUDIT_SQL)])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_audit_matches_reference_sql(spark, data_root, name, sql, which):
    root = str(data_root / which)
    assert_frames_match(getattr(jobs, name)(spark, root), duck(sql, root))
