"""Indicator names, groups and model presets.

These are the column names of the monthly indicator table and the feature
lists the forecasting jobs use.  They are presets: every operator takes
column lists as arguments, these only name the defaults.
"""

from __future__ import annotations

# The 32 indicator columns of the monthly table, in table order.
INDICATORS: tuple[str, ...] = (
    "overall_index",
    "food_and_beverage",
    "non_food_and_services",
    "wholesale_price_index",
    "salary_and_wage_rate_index",
    "narrow_money_m1",
    "broad_money_m2",
    "domestic_credit",
    "private_sector_credit",
    "net_government_credit",
    "government_expenditure",
    "government_revenue",
    "import_values",
    "export_values",
    "remittance_inflow",
    "foreign_exchange_reserve",
    "indian_cpi",
    "china_cpi",
    "usa_cpi",
    "policy_rate",
    "commercial_bank_lending_rates",
    "usd",
    "inr",
    "crude_oil_prices",
    "global_food_price_index",
    "agricultural_wages",
    "industrial_wages",
    "construction_wages",
    "fiscal_deficit",
    "trade_deficit",
    "agricultural_production_index",
    "industrial_production_index",
)

# The 19 level columns that get month-on-month and year-on-year changes.
CHANGE_INDICATORS: tuple[str, ...] = INDICATORS[:19]

# Headline target and its two basket components.
TARGET = "overall_index_mom"
HEADLINE_LEVELS: tuple[str, ...] = ("overall_index", "food_and_beverage", "non_food_and_services")

# Basket weights of the two components of the headline index.
BASKET_WEIGHTS: dict[str, float] = {"food_and_beverage": 0.4, "non_food_and_services": 0.6}

# The twelve model features of the tree models: four price, four monetary, four external.
PRICE_FEATURES: tuple[str, ...] = (
    "food_and_beverage_mom",
    "non_food_and_services_mom",
    "wholesale_price_index_mom",
    "indian_cpi_mom",
)
MONETARY_FEATURES: tuple[str, ...] = (
    "broad_money_m2_mom",
    "domestic_credit_mom",
    "private_sector_credit_mom",
    "policy_rate",
)
EXTERNAL_FEATURES: tuple[str, ...] = ("usd", "inr", "crude_oil_prices", "global_food_price_index")
MODEL_FEATURES: tuple[str, ...] = PRICE_FEATURES + MONETARY_FEATURES + EXTERNAL_FEATURES

# Exogenous regressors of the seasonal ARIMA model: the price group plus month terms.
SARIMAX_EXOG: tuple[str, ...] = PRICE_FEATURES + ("month_sin", "month_cos")

# Holdout cutoff: rows before this date train, the rest test.
SPLIT_DATE = "2023-06-01"

# Member models of the blend and their fixed weights.
MEMBERS: tuple[str, ...] = ("sarima", "xgboost", "random_forest")
PIPELINE_WEIGHTS: dict[str, float] = {"sarima": 0.5, "xgboost": 0.25, "random_forest": 0.25}
FORECAST_PAGE_WEIGHTS: dict[str, float] = {"sarima": 0.4, "xgboost": 0.3, "random_forest": 0.3}

# All model labels that appear in exported forecasts.
FORECAST_MODELS: tuple[str, ...] = ("sarima", "xgboost", "random_forest", "naive", "seasonal_naive", "mean")

# The three forecast targets.
TARGETS: tuple[str, ...] = ("overall_index_mom", "food_and_beverage_mom", "non_food_and_services_mom")

# Two-sided 95% normal quantile.
Z95 = 1.959964
