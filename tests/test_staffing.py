from __future__ import annotations

import pytest

from marquee.operators import staffing
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("job,sql", [
    (staffing.staff_sales_job, staffing.STAFF_SALES_SQL), (staffing.refund_exposure_job, staffing.REFUND_EXPOSURE_SQL),
    (staffing.hourly_box_office_job, staffing.HOURLY_BOX_OFFICE_SQL)])
def test_report_matches_its_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), duck(sf001), sql)
