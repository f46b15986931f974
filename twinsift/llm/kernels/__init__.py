"""NumPy and Arrow steps that run inside tasks.

They import only other kernels and are pickled by value, so executors do not need the package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
