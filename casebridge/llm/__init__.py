"""Operators that turn a text corpus into training data for language models.

Every operator processes complete texts of any length, returns an empty result for empty input, and
documents how it handles nulls, ties, duplicate rows and extra columns.

Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with each task, so executors need only its third-party dependencies.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
