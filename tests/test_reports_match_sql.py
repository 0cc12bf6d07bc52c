"""Every job with a reference SQL statement returns the same rows as DuckDB running it."""

import pytest

from compare import assert_same_rows, data_dir
from salesmart import jobs
from salesmart.plans import reference_sql as R

CASES = sorted(
    n[:-4].lower() for n in dir(R) if n.endswith("_SQL") and hasattr(jobs, n[:-4].lower())
)


@pytest.mark.parametrize("name", CASES)
@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_job_matches_reference_sql(spark, sf, name):
    folder = data_dir(sf)
    assert_same_rows(getattr(jobs, name)(spark, folder), folder, getattr(R, name.upper() + "_SQL"))


@pytest.mark.parametrize("name", ["revenue_by_store", "load_fact_sales", "sales_summary", "account_order_gaps"])
def test_job_matches_reference_sql_sf001(spark, name):
    folder = data_dir("sf0.01")
    assert_same_rows(getattr(jobs, name)(spark, folder), folder, getattr(R, name.upper() + "_SQL"))
