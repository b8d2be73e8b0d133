"""Control over where and how often Spark evaluates an expression."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(expr: Column) -> Column:
    """Evaluate an expensive expression once per row at this point in the query plan.

    Spark inlines an expression into each filter on its result and pushes those filters down toward
    the scan, where there may be far more rows. Wrapping it in a generator prevents both.
    """
    return F.explode(F.array(expr))
