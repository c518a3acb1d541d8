"""Column expressions shared by the operators."""

from eodlake.functions.columns import (
    annualized_return,
    nan_to_null,
    safe_ratio_minus_one,
    sharpe_ratio,
)
