"""Column functions built from Spark built-ins: text parsing, exact decimal
rounding and JSON packing and repair."""
