"""Builders for scalar Spark SQL expressions.

Each function takes a SQL string (usually a column name) and returns one for ``selectExpr``,
``where`` or ``expr``. Only built-in functions are used, so everything runs in generated JVM code.
Using strings sends a large expression to the JVM in one Py4J call rather than one per node.
"""
