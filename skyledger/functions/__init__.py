"""Scalar and aggregate expressions composed from Spark's built-in functions.

Each helper takes and returns Spark SQL strings for use in ``selectExpr``, ``where`` or ``expr``. Wide tables need
hundreds of expressions, and a SQL string costs one JVM call whereas a ``Column`` tree costs several per node.
"""
