"""adlake: advertising performance analytics on Spark.

Daily reports from several ad platforms arrive with their own column names.
adlake lands them (typed, strictly validated), conforms them into one unified
relation, builds a star schema (a fact table plus date, platform and campaign
dimensions) with consistently defined cost, revenue, video and engagement KPIs,
precomputes rollups with budget shares, validates every layer with declarative
data-quality checks, and publishes tables and CSV exports only when all checks
pass.

Everything is a function from DataFrames to DataFrames built on Spark's
built-in operators, so Catalyst plans the work and the same code runs on a
laptop or on a cluster.
"""

__version__ = "0.1.0"
