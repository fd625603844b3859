"""Operators: profiling, descriptives, correlations, models, diagnostics and reports."""
