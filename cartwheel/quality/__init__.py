"""Data quality: rules, load validation checks and violation listings."""
