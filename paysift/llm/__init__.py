"""Operations for preparing language-model training data: deduplication, cleaning, mixing and sharding.

Functions of this package are sent to executors with their code, so executors
need only the third-party libraries, not the package itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
