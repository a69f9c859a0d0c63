"""Scalar SQL expression builders.

Each takes and returns Spark SQL expression strings, so they can be composed and passed to
`selectExpr`, `where`, `F.expr` or `spark.sql`. All expressions are evaluated in the JVM.
"""
