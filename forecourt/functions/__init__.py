"""Scalar expression builders.

Each function takes Spark SQL expressions (usually column names) and returns an expression string
for use in ``selectExpr``, ``where`` or ``expr``. The expressions run in generated JVM code, work in
both batch and streaming queries, and do not depend on the session time zone.
"""
