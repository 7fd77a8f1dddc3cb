"""alfaflow: a Spark-native medallion lake for literacy indicators.

Raw tables (directories, code dictionary, official indicators, targets,
student microdata, an event queue and two audit logs) are landed, cleaned
into silver tables, checked for quality and published as gold tables and
reports.  Everything is expressed with DataFrames and Structured Streaming
so that Catalyst plans the work and executors carry the rows.
"""

__version__ = "0.1.0"
