"""tributary: change-data-capture feeds folded into analysis-ready tables on Apache Spark.

Raw insert/update/delete events for patients, providers and claims are kept as
append-only bronze tables, folded into latest-state (type 1) and full-history
(type 2) silver tables that stay correct when events arrive late, twice or out of
order, and summarised into gold views, measures and report datasets.

Everything is expressed with Spark's public DataFrame, SQL and Structured
Streaming APIs so Catalyst plans the work and it scales with the cluster.
"""

__version__ = "0.1.0"
