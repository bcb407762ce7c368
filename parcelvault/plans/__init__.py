"""Spark jobs for the delivery network, composed from the operators.

A job is a function that takes a SparkSession and an input directory and returns a DataFrame. Jobs
that write tables also take a ``target`` directory, which defaults to a new directory under
``spark.checkpoint.dir``.
"""
