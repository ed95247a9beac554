"""Training-data operators over document, page, conversation and vector tables.

Functions of this package that run on executors travel there by value, so
executors need Python, NumPy and PyArrow but no installed copy of the package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
