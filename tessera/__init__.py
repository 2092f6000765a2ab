"""Spark-native batch and streaming analytics.

Subpackages:

* ``functions``  - column expressions shared by many jobs (lenient parsing, tokenizers).
* ``sources``    - readers and writers: tables, delimited and plain text, JSON user files.
* ``operators``  - DataFrame-to-DataFrame transforms, one module per subject area.
* ``plans``      - whole jobs over a folder of tables: load, transform, write, report.
* ``streaming``  - record streams: publish, consume, stateful word counts, file relay.

The few functions that run in Python workers (pandas UDFs, map/reduce steps, stream state
functions) are sent to the workers by value, so executors need no copy of this package.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

cloudpickle.register_pickle_by_value(sys.modules[__name__])
