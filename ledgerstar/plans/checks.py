"""The declared data checks of the eleven models (94 checks).

Each model lists its key columns (unique and not null), its other
required columns (not null), its columns with a closed set of values,
and the fact's foreign keys to its dimensions.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from ledgerstar.operators.quality import Check, evaluate, violations

ACTIVE_VALUES = ("ACTIVE", "INACTIVE")
PRICE_BAND_VALUES = ("LOW", "MEDIUM", "HIGH", "VERY HIGH", "N/A")
HALF_YEAR_VALUES = (1, 2)
DIRECTION_VALUES = ("INCREASE", "DECREASE", "STABLE", "UNKNOWN")

# model: (unique and not-null keys, not-null columns, {column: accepted values})
DECLARED = {
    "stg_product": (["product_id"],
                    ["product_name", "list_price", "standard_cost", "profit", "margin", "active",
                     "sold_for", "discrete_price", "color", "weight_unit", "size_unit"],
                    {"active": ACTIVE_VALUES, "discrete_price": PRICE_BAND_VALUES}),
    "stg_salesperson": (["salesperson_id"], ["full_name", "commission_pct"], {}),
    "stg_territory": (["territory_id"], ["territory_name", "country_name", "territory_group"], {}),
    "stg_sales_order": (["sales_order_detail_id"],
                        ["sales_order_id", "order_date", "product_id", "order_qty", "line_total"],
                        {}),
    "stg_date": (["date_day"], [], {}),
    "stg_exchange_rate": (["date_day"], ["usd_pln_rate", "rate_change_direction"],
                          {"rate_change_direction": DIRECTION_VALUES}),
    "dim_product": (["product_key", "product_id"],
                    ["product_name", "list_price", "profit", "margin_pct", "active",
                     "discrete_price", "sold_for_months"],
                    {"active": ACTIVE_VALUES, "discrete_price": PRICE_BAND_VALUES}),
    "dim_salesperson": (["salesperson_key", "salesperson_id"],
                        ["full_name", "territory_name", "country_name", "territory_group",
                         "commission_pct"], {}),
    "dim_territory": (["territory_key", "territory_id"],
                      ["territory_name", "country_name", "territory_group"], {}),
    "dim_date": (["date_key", "full_date"],
                 ["year", "half_year", "quarter", "month", "month_name", "day_of_month",
                  "is_weekend"], {"half_year": HALF_YEAR_VALUES}),
    "fact_sales": (["sales_fact_key"],
                   ["order_date_key", "product_key", "territory_key", "order_qty", "unit_price",
                    "line_total", "line_total_pln", "usd_pln_rate", "rate_change_direction"],
                   {"rate_change_direction": DIRECTION_VALUES}),
}

# Foreign keys of the fact: (column, parent model, parent column).
RELATIONSHIPS = [
    ("order_date_key", "dim_date", "date_key"),
    ("product_key", "dim_product", "product_key"),
    ("territory_key", "dim_territory", "territory_key"),
]


def declared_checks() -> list[Check]:
    checks: list[Check] = []
    for model, (keys, required, accepted) in DECLARED.items():
        for k in keys:
            checks.append(Check(model, k, "unique"))
            checks.append(Check(model, k, "not_null"))
        checks += [Check(model, c, "not_null") for c in required]
        checks += [Check(model, c, "accepted_values", tuple(v)) for c, v in accepted.items()]
        if model == "fact_sales":
            checks += [Check(model, c, "relationships", parent=p, parent_column=pc)
                       for c, p, pc in RELATIONSHIPS]
    return checks


def run_checks(spark: SparkSession, models: Mapping[str, DataFrame]) -> DataFrame:
    """Evaluate the declared checks on built models; one report row per check."""
    return evaluate(spark, models, declared_checks())


def model_keys() -> dict[str, str]:
    """The grain key column of each model (its first unique column)."""
    return {model: keys[0] for model, (keys, _, _) in DECLARED.items()}


def check_violations(spark: SparkSession, models: Mapping[str, DataFrame]) -> DataFrame:
    """Offending values (or row keys) behind every failing declared check."""
    return violations(spark, models, declared_checks(), model_keys())
