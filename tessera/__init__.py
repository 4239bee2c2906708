"""tessera: batch and streaming analytics on Spark DataFrames.

Modules:

- ``functions``: column expressions (text cleaning, field extraction, vector maths).
- ``sources``: readers and writers for tables, delimited text and result files.
- ``operators``: DataFrame-to-DataFrame operators (tags, moments, TF-IDF, ordering,
  similarity joins, sketches).
- ``ml``: ``pyspark.ml`` estimators and models (gradient-descent linear regression,
  random-hyperplane LSH) and validation helpers.
- ``plans``: named end-to-end jobs over a folder of Parquet tables.
- ``streaming``: Structured Streaming versions of the counting and scoring jobs.
"""

__version__ = "0.1.0"
