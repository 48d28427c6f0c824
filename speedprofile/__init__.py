"""speedprofile: find and correct anomalies in weekly road-speed profiles with Spark.

Every step is a plain function from DataFrames to a DataFrame. Steps compose into one lazy plan
over all tile groups; the caller owns the session and decides when to run or write.
"""

from speedprofile.config import KEY, Params

__all__ = ["KEY", "Params"]
