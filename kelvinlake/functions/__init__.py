"""Column expressions for UTC time arithmetic and temperature range checks."""
