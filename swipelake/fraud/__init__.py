"""Fraud analytics: temporal patterns, analyst verdicts and customer link analysis."""
