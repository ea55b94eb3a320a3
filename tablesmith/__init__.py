"""tablesmith: generate, perturb, profile and ingest tabular data on Spark.

Every operator is a function from DataFrame to DataFrame built from native
Spark expressions. Random draws are keyed on a seed, a tag and a row key, so a
rerun gives the same rows under any partitioning.
"""

__version__ = "0.1.0"
