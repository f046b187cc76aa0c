"""NumPy kernels that run inside Spark tasks on chunks of bounded size.

Kernels are pickled by value and shipped with each task, so executors need NumPy and Arrow but not
barwright. They must therefore not import from the rest of barwright.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
