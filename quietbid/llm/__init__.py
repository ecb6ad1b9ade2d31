"""Text corpus preprocessing for language model training. Nothing else in the library depends on this package.

Operators read the ``doc_id`` and ``text`` columns, plus ``source`` where documented. Reports have their
own schemas and filters preserve the input schema, so extra input columns cannot cause name collisions.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
