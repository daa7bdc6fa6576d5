"""Column-level building blocks: exact rounding, calendar, classifiers and skew-safe ordering."""
