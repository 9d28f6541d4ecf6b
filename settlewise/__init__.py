"""settlewise: a PySpark warehouse and report library for voucher commerce.

A customer pays for a shop voucher, then redeems it in the shop (a "write-off")
or is refunded, and the platform settles with the shop. The library conforms the
raw exports, builds the daily settlement table, answers the standard reports,
offers the underlying analytic operators for any DataFrame, audits the data and
keeps streaming views up to date. Every transform is lazy: it takes DataFrames
and returns a DataFrame, so Catalyst plans the whole job.
"""

__version__ = "0.1.0"


def _ship_udf_code_with_tasks() -> None:
    """Serialise the package's Python UDF code by value, so executors need not install it."""
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_udf_code_with_tasks()
