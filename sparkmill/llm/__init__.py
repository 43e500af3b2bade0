"""Preparing training text at scale: quality, language, secrets, near duplicates, tokens.

Each module holds one operator with a general ``DataFrame -> DataFrame``
interface; ``queries`` applies them to the corpus tables. The functions that
run Python on executors are sent by value, so executors need only the
third-party libraries, not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
