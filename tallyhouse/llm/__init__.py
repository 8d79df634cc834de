"""Operators that turn a text corpus into training data for language models."""

import sys

from pyspark import cloudpickle

from tallyhouse import errors

# Pickle task code by value so this package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(errors)
