"""Operators that turn a raw text corpus into training data for language models.

Documents are rows with an integer ``doc_id`` and a ``text``. Nothing else in the library imports
this subpackage, so it can be left out of a deployment.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's code by value so that executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
