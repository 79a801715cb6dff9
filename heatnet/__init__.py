"""Failure analysis for district-heating pipe networks on Apache Spark.

The package builds a routable graph from pipe and device layers, labels the
isolation zones of the network, answers failure requests (which pipes, valves,
chambers, substations and plants a break cuts off) and produces the feature
tables and reports that operators use.  All heavy work is expressed with
DataFrame operations so Catalyst and AQE plan it for the cluster.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
