"""Column expressions: exact rounding, trip times, geography and code labels."""
