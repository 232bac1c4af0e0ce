"""Column expressions and small per-record helpers used by the operators."""
