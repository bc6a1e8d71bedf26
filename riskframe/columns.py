"""Column roles and fixed business constants of the risk portfolio."""

from __future__ import annotations

KEY = "customer_id"
LABEL = "is_high_risk"
CATEGORICAL = "policy_type"

# The six numeric model features, in the order the model and reports use.
NUMERIC_FEATURES = (
    "age",
    "annual_income",
    "health_score",
    "has_chronic_disease",
    "past_claims_amount",
    "bmi",
)
# The seven features of a customer profile.
PROFILE_FEATURES = NUMERIC_FEATURES + (CATEGORICAL,)
# The nine stored columns of a portfolio row.
PORTFOLIO_COLUMNS = (KEY,) + PROFILE_FEATURES + (LABEL,)
DOUBLE_COLUMNS = ("annual_income", "health_score", "past_claims_amount", "bmi")
INT_COLUMNS = ("age", "has_chronic_disease", LABEL)

# Ages above this are data-entry sentinels and are capped to it.
AGE_CAP = 100

# Half-open age bands (name, lower inclusive, upper exclusive).
AGE_BANDS = (("18-40", 18, 40), ("40-60", 40, 60), ("60-100", 60, 100))

# Defaults for unspecified fields of a submitted profile; income and policy type
# are derived from the portfolio (truncated median income, first sorted level).
PROFILE_DEFAULTS = {
    "age": 45,
    "health_score": 60.0,
    "bmi": 25.0,
    "past_claims_amount": 150.0,
    "has_chronic_disease": 0,
}

# Form widget steps and ranges used to snap a stored customer into a profile:
# feature -> (step, low, high); age's range comes from the portfolio.
WIDGET_STEPS = {
    "age": (1.0, None, None),
    "health_score": (1.0, 0.0, 100.0),
    "bmi": (0.5, 10.0, 50.0),
    "annual_income": (100.0, 0.0, 12000.0),
    "past_claims_amount": (10.0, 0.0, 2000.0),
}

DEFAULT_THRESHOLD = 0.5
DEFAULT_SEED = 42
HIGH_RISK = "HIGH-RISK"
LOW_RISK = "LOW-RISK"
