"""shoplens: click-stream and labelled-image analytics on Apache Spark.

The package is organised by role:

- ``functions``: Column expressions (URL parts, click-line parsing, score
  arithmetic) that stay inside Spark's code generation.
- ``sources``: readers for the click log, the IP lookup, flat exports and
  image data, all with fixed schemas.
- ``operators``: DataFrame-to-DataFrame reports and transforms.
- ``plans``: end-to-end jobs that read a table folder, run operators and
  return (or write) results.
- ``streaming``: Structured Streaming sources, running and windowed
  aggregates, and checkpointed sinks.
- ``ml``: dataset preparation, batch scoring and data-parallel training of
  a small convolutional network.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming", "ml"]
