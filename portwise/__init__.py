"""Portwise: seaport and container-terminal analytics on Spark.

Loads and validates a star schema of vessel calls and cargo movements, computes marts, business
queries and dashboard datasets, and folds container-yard commands into current state, audit log
and yard occupancy, in batch or with Structured Streaming.
"""

__version__ = "0.1.0"
