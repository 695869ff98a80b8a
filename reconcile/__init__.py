"""Table reconciliation on Spark.

Compare two copies of a table by key and report, column by column, which
rows pair up, which exist on one side only, which values differ, whether
keys repeat equally often, and whether a difference is only an effect of
repeated keys or shifted rows.
"""

from reconcile.operators.comparison import Comparison
from reconcile.operators.schema import SchemaError, align_schema

__all__ = ["Comparison", "SchemaError", "align_schema"]
