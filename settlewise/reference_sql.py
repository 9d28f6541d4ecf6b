"""Independent SQL statements of the queries, for cross-checking with another engine.

Each ``<query>.sql`` file beside the query's code states in plain SQL what that
query returns, over views named after the raw tables (``shop``, ``sku``,
``voucher_order``, ``traffic_log``, ``shop_metric``). The statements share no
code with the Spark jobs, so agreement between the two is evidence that both
are right.
"""

from __future__ import annotations

from importlib import resources

_PACKAGES = ("settlewise.plans", "settlewise.streaming")


def reference_statements() -> dict[str, str]:
    """Every bundled statement, keyed by the query it checks."""
    out: dict[str, str] = {}
    for package in _PACKAGES:
        for entry in sorted(resources.files(package).iterdir(), key=lambda e: e.name):
            if entry.name.endswith(".sql"):
                out[entry.name[:-4]] = entry.read_text(encoding="utf-8")
    return out
