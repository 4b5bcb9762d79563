"""wastetrail: multi-tenant waste-transaction processing on Spark.

Tenants deliver semicolon-separated event files to a landing store. The
library lists and parses those files, cleans and validates each file as one
batch against a declarative column spec, merges passing batches into a
cumulative ledger keyed by event id, computes ESRS E5-5 waste figures over the
ledger and delivers per-tenant CSV or JSON exports. Every step is a DataFrame
transformation over all tenants at once; `tenant` is a column, never a loop.
"""

__all__ = ["functions", "sources", "operators", "plans", "sinks", "streaming"]
