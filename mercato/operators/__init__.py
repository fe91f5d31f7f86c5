"""Generic DataFrame operators: validation, nesting, lifecycle, marts,
quality checks, reports and batch lineage."""
