"""Text corpus preprocessing for language-model training.

Each operator takes a DataFrame with ``doc_id`` and ``text`` (or turns, for chat formatting) and returns a DataFrame.
Nothing else in the library depends on this package.

The package is pickled by value, so executors need its dependencies installed but not the package itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
