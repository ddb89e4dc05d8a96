"""marketlake: Spark jobs for a web shop and its ad exchange.

Access logs become sessions and visits; ad requests become delivery reports,
device identity graphs and tag profiles; shop orders and change capture keep
member and order tables current; click streams feed windowed and stateful
counters.  Every job is a DataFrame (or Structured Streaming) plan so that
Catalyst can push filters, prune columns and pick join strategies.

Layout:
    sources/    reading tables and files, writing sinks
    functions/  Column-expression helpers (IP numbers, geohash, masking, time)
    operators/  reusable DataFrame -> DataFrame building blocks
    plans/      batch jobs over the shop and ad tables
    streaming/  Structured Streaming jobs over the same tables
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
