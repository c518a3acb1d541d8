"""Vendor quote-file parsing, quarantine and upsert against DuckDB restatements."""

import pytest

from eodlake.plans import quote_loading as ql
from tests.oracle import compare

CASES = [
    (ql.parse_quote_lines, ql.PARSE_QUOTE_LINES_SQL),
    (ql.quarantined_quote_lines, ql.QUARANTINED_QUOTE_LINES_SQL),
    (ql.late_quotes, ql.LATE_QUOTES_SQL),
    (ql.load_quote_files, ql.LOAD_QUOTE_FILES_SQL),
    (ql.refresh_returns_from_files, ql.REFRESH_RETURNS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, data_root, folder, job, sql):
    base = f"{data_root}/{folder}"
    compare(job(spark, base), base, sql)
