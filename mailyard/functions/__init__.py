"""Column expressions: header split, addresses, dates, subjects and calendar parts."""
