"""isoterma: weather-station reading analytics on Apache Spark.

The package turns raw station feeds into a normalised station model,
validates it, migrates it to document and time-series layouts, and answers
data-quality and time-series questions.  Every operator is a function from
DataFrames to a DataFrame built from Spark's own expressions, so Catalyst
plans it and the same code runs on one machine or a cluster.

Layout:

* ``isoterma.schemas``   explicit schemas of every table;
* ``isoterma.functions`` column helpers (time parsing, rounding, ids, JSON);
* ``isoterma.sources``   readers, writers and the committed table store;
* ``isoterma.operators`` the DataFrame operators;
* ``isoterma.plans``     jobs that read a table folder and run operators;
* ``isoterma.streaming`` Structured Streaming jobs over the live feed.
"""

__version__ = "0.1.0"
