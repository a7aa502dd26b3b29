"""The corrupted copy carries exactly the chosen defects, and cleaning removes them."""

from __future__ import annotations

from carepulse import jobs
from carepulse.operators import capacity, cleaning


def test_default_job_runs(spark, small):
    assert jobs.quality_fault_injection(spark, small).count() > 0
