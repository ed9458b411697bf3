"""Customer-retention analytics on Apache Spark.

From a log of customer interactions, ebbwatch builds point-in-time features and inactivity labels,
trains and backtests calibrated churn models, and scores customers into ranked risk lists.
"""

from ebbwatch.settings import EVENT_SETS, Settings, event_set

__all__ = ["EVENT_SETS", "Settings", "event_set"]
