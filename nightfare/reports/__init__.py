"""Read-only reports for revenue managers and the pricing operations team."""
