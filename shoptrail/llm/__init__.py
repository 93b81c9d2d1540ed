"""Operators that turn a text corpus into training data for language models.

They read ``doc_id`` (an integer), ``text`` and any additional columns listed in their docstrings. Other columns are
ignored or passed through, regardless of name. Null text is treated as empty, and an empty input produces an empty
result.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
