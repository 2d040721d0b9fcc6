"""Customer targeting and campaign analytics on Spark.

The package turns profile, order, payment, traffic and finance-app tables into
per-account features, behavioural tags, ranked contact lists, treatment and
control audiences, and campaign measurements. Every operator is a plain
``DataFrame -> DataFrame`` function; the runners in :mod:`audience_engine.jobs`
bind them to a folder of Parquet tables, and :mod:`audience_engine.workflow`
runs a whole campaign with every stage stored once.
"""

__all__ = ["session", "settings", "jobs", "workflow"]
