"""tickwise: price-tick analytics on Spark.

The package decodes JSON open/high/low/close/volume tick messages, delivered through a
message topic, landed text files or a typed archive, and computes per-symbol analytics over
sliding event-time windows: moving averages, average profit, the most profitable symbol of
each window, bars, data-quality reports and approximate summaries. Every job is a DataFrame
transformation, so the same code serves stored tables and Structured Streaming.

Layout:

- ``tickwise.functions``: column expressions (decoding rules, exact sums, text formats).
- ``tickwise.sources``: readers for the stored tables, the topic and landed files.
- ``tickwise.operators``: DataFrame -> DataFrame building blocks (windows, aggregates,
  ranking, quality checks, series, sketches, history).
- ``tickwise.plans``: named batch jobs over a folder of tables.
- ``tickwise.streaming``: continuous jobs with checkpoints, watermarks and state.
"""

import sys

from pyspark import cloudpickle

__all__ = ["__version__"]

__version__ = "0.1.0"

# Python functions shipped to executors (pandas UDFs, mapInPandas) travel with their code,
# so executors need no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
