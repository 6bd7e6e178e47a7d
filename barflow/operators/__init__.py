"""DataFrame-in, DataFrame-out operators over bar tables.

Functions that run inside Python workers are shipped with the job, so workers
need numpy and pyarrow but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
