"""The repurchase model's features in DuckDB SQL."""

from tallyhouse.plans.loyalty_sql import FEATURE_TABLE

_INPUTS = (
    "status",
    "total_orders",
    "total_spent",
    "avg_order_value",
    "rating",
    "coupons",
    "frequency",
    "monetary_value",
    "frequency_score",
    "monetary_score",
    "order_growth_est",
    "spending_index",
)
_FILLED = ", ".join(
    f"CASE WHEN isfinite({name}::DOUBLE) THEN {name}::DOUBLE ELSE 0 END AS {name}"
    for name in _INPUTS
)
_STANDARDIZED = ", ".join(
    f"""CASE WHEN min({name}) OVER () = max({name}) OVER () THEN 0
             ELSE ({name} - avg({name}) OVER ()) / stddev_pop({name}) OVER () END AS {name}"""
    for name in _INPUTS
)

FEATURE_MATRIX = f"""
    SELECT customer_id, sheet_row, is_active AS label, {_FILLED} FROM ({FEATURE_TABLE})
"""

STANDARDIZED_FEATURES = (
    f"SELECT customer_id, sheet_row, {_STANDARDIZED} FROM ({FEATURE_MATRIX})"
)
