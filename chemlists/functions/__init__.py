"""Column expressions built only from Spark's built-in functions.

Everything here stays inside the JVM and whole-stage code generation; no
Python runs per row.
"""
