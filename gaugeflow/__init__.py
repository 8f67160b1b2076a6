"""gaugeflow: keyed sensor-reading and text-line jobs on Spark DataFrames.

The library is a set of plain functions from DataFrame to DataFrame (usable
with ``df.transform``) plus a few jobs that read and write folders. Batch and
Structured Streaming inputs share the stateless operators; order-dependent
results take an explicit, unique arrival-order column instead of relying on
DataFrame order.

Functions and classes of this package that run inside tasks (the Arrow
pass of the ordered operator, the text sink's writers) are pickled by value,
so executors need no installed copy of the package; shipping it with
``--py-files`` works as well.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

from gaugeflow.session import build_session, work_root

__all__ = ["build_session", "work_root"]
