"""Row-level rules as Spark SQL expressions.

These are SQL strings rather than ``Column`` objects: every ``Column`` call is a round trip to the JVM,
which adds up to seconds for a table with a hundred features.
"""
