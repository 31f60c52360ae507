"""Scalar expressions composed of built-in Spark functions, for both batch and streaming DataFrames.

They take and return SQL strings, for use with `selectExpr`, `where` and `F.expr`. A SQL string needs one
JVM call instead of hundreds, which matters when a plan is built for each micro-batch.
"""
