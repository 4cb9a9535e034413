"""Operators that turn raw documents, pages and conversations into training data for language models."""

import sys

from pyspark import cloudpickle

# Pickle this package's modules by value so their code ships with the tasks and need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
