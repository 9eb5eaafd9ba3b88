"""Column expressions shared by the plans: status rules, calendar helpers, safe ratios, statistics."""
