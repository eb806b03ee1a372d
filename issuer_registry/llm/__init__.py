"""Operations for preparing language-model training text with Spark.

The functions that run in tasks are sent to the executors by value, so the
package need only be installed where the job is started.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
