"""Column expressions shared across operators.

All use Spark built-in functions and are independent of the session time zone. None raises on
invalid data: unparseable values become null.
"""
