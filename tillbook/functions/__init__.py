"""Column expressions: date parsing, calendar arithmetic, change metrics and Italian formats."""
