"""bookdepth: order-book analytics on Spark.

Rebuilds limit order books from depth snapshots and incremental diffs, detects
sequence gaps, and computes a depth-weighted bid/ask imbalance per symbol and
one-second event-time window, with a latest-value table for lookups and an
hourly history for SQL. Every operator is a ``DataFrame -> DataFrame``
function, so the same definitions serve batch backfills and streams.
"""

import sys

from pyspark import cloudpickle

from bookdepth.session import build_session, checkpoint_root

# The few pandas steps ship their code to Python workers by value, so the
# workers do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["build_session", "checkpoint_root"]
