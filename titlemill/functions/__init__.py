"""Column-level helpers that take and return Spark SQL expression strings, such as column names.

The same definition therefore works in ``selectExpr``, filters, SQL lambdas and view definitions.
All expressions use Spark built-ins and run in the JVM.
"""
