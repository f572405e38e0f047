"""Column builders shared by the reports: predicates, date parts, rounding and text."""
