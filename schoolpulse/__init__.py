"""schoolpulse: usage reporting for an e-learning product sold to schools through resellers.

The library turns a user roster and tables of usage and logins into the reports a
reseller or an account team reads: a per-school overview for any date range, day-by-day
usage and login matrices at reseller, school and batch level, picker lists, freshness and
data-quality checks, and incremental upkeep of the reporting tables.

Every report is a function from Spark DataFrames to a Spark DataFrame built from Spark's
own operators, so Catalyst prunes columns, pushes filters into the Parquet scan and plans
partial (map-side) aggregation before every shuffle.
"""

from schoolpulse.settings import DEMO_RESELLERS, ReportSettings
from schoolpulse.sources.tables import Tables, load_tables

__all__ = ["DEMO_RESELLERS", "ReportSettings", "Tables", "load_tables"]
