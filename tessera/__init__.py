"""Spark jobs for movie-rating analytics, partitioned rating layouts, business search
and taxi hot-spot analysis.

Subpackages:

- ``sources``: readers with declared schemas, text parsers and writers.
- ``functions``: column expressions (point, time and rectangle parsing, haversine,
  grid binning, exact global row numbering).
- ``operators``: DataFrame-to-DataFrame jobs, one module per domain.
- ``plans``: end-to-end jobs that read a table folder, run operators and store results.
- ``streaming``: Structured Streaming versions of the incremental jobs.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
