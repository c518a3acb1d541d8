"""Physical plans: no Python in cleaning, no global window over prices, pruned scans."""

import pytest

from eodlake.plans import analysis_path as ap
from eodlake.plans import analytics as an
from eodlake.plans import database_path as dp

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def single_partition_subtrees(text: str) -> list[str]:
    """The plan lines under each single-partition exchange."""
    lines = text.splitlines()
    out = []
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            depth = len(line) - len(line.lstrip(" :|+-"))
            sub = []
            for nxt in lines[i + 1:]:
                if len(nxt) - len(nxt.lstrip(" :|+-")) <= depth:
                    break
                sub.append(nxt)
            out.append("\n".join(sub))
    return out


JOBS = [
    dp.clean_prices,
    dp.sql_daily_returns,
    dp.export_daily_returns,
    dp.monthly_price_stats,
    ap.dense_price_panel,
    ap.filled_price_panel,
    ap.monthly_returns,
    an.return_stats,
    an.capm,
    an.boxplot_stats,
    an.cumulative_return_series,
]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_plan_is_jvm_side_and_partitioned(spark, sf0001, job):
    text = plan_text(job(spark, sf0001))
    assert not any(node in text for node in PYTHON_NODES)
    for sub in single_partition_subtrees(text):
        assert "eod_quotes" not in sub and "ticker" not in sub, sub


def test_quote_scan_is_pruned_and_filtered(spark, sf0001):
    text = plan_text(ap.AnalysisPath(spark, sf0001).returns())
    scans = [line for line in text.splitlines() if "FileScan parquet" in line and "ticker" in line]
    assert scans
    for line in scans:
        schema = line[line.index("ReadSchema:"):]
        assert "open" not in schema and "volume" not in schema and "received_at" not in schema
        assert "PushedFilters: [IsNotNull(date), GreaterThanOrEqual(date," in line
