"""Column expressions for money, dates, order fields and the JSON order format."""
