"""DataFrame operators and ML estimators."""
