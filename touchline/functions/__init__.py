"""Column expressions: missing values, dates, numbers, CSV, exact statistics and football rules."""
