"""Spark SQL expression builders.

The builders take and return SQL strings. Feature and model projections have hundreds of terms, and a
string needs a single JVM call, whereas ``Column`` objects need several calls per term. No expression
depends on the session time zone or ANSI mode.
"""
