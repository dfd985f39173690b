"""creditlens: loan-book analytics on Spark.

Validates raw loan deliveries, builds a typed loan-level fact table, and computes default
rates by vintage and segment, maturity bias, credit economics, open-book exposure and
stressed expected loss, publishing only builds whose reconciliation controls pass.
"""

__version__ = "0.1.0"
