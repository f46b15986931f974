"""NumPy kernels that run inside tasks, on Arrow batches that Spark has partitioned, sorted and limited in size.

Kernels import nothing else from the library and are pickled by value, so executors do not need the
package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
