"""Patient, claim and encounter analytics on Apache Spark.

Analyses are DataFrame transformations. Each has a ``run_<job>(spark, data_dir)`` entry point that applies it to
the extracts in a directory; ``python -m wardlight list`` lists them all.
"""

__version__ = "0.1.0"
