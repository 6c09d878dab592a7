"""Data quality: declarative rules, column profiling and per-delivery checks."""
