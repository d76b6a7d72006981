"""Column expressions: dates, rounding, aggregates and the pricing formulas."""
