"""Data quality reports against their DuckDB restatements."""

import pytest

from eodlake.plans import data_quality as dq
from tests.oracle import compare

CASES = [
    (dq.price_key_violations, dq.PRICE_KEY_VIOLATIONS_SQL),
    (dq.off_calendar_quotes, dq.OFF_CALENDAR_QUOTES_SQL),
    (dq.date_range_check, dq.DATE_RANGE_CHECK_SQL),
    (dq.yearly_coverage, dq.YEARLY_COVERAGE_SQL),
    (dq.symbol_coverage, dq.SYMBOL_COVERAGE_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, data_root, folder, job, sql):
    base = f"{data_root}/{folder}"
    compare(job(spark, base), base, sql)
