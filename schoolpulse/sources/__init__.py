"""Reading the reporting tables and writing report output."""
