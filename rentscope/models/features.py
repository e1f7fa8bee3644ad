"""Target and feature columns for the rent models."""

TARGET = "price"

NUMERIC_FEATURES = ("bedrooms", "bathrooms", "longitude", "latitude")
FEATURES = (*NUMERIC_FEATURES, "walk_score")

FEATURE_SETS = {"numeric": NUMERIC_FEATURES, "walk_score": FEATURES}
