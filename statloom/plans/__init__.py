"""Star schema and report findings built from the operators."""
