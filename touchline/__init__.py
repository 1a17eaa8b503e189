"""touchline: tournament feed analytics on Spark.

Flattens landed JSON payloads of fixtures, teams and standings, loads them insert-only into typed tables, and
computes Gold, exploratory, profiling and validation reports with Spark's own DataFrame operators.
"""

__version__ = "0.1.0"
