"""Feature engineering for very large transaction tables, on Spark."""

from txnmill.recipe import (
    APPROX,
    EXACT,
    STABLE,
    FeatureParams,
    Profile,
    transaction_features,
)

__all__ = [
    "APPROX",
    "EXACT",
    "STABLE",
    "FeatureParams",
    "Profile",
    "transaction_features",
]
