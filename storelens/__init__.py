"""storelens: Spark jobs for local-business review data.

Every job is a function from DataFrames (or a session and table paths) to a
lazy DataFrame.  The caller owns the SparkSession; jobs never collect rows to
the driver, register views or stop the session.
"""

__version__ = "0.1.0"
