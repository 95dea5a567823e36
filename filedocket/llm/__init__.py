"""Prepare a text corpus for training language models: score, scan, deduplicate, mix and tokenize it.

Operators take document DataFrames with an integer ``doc_id`` column and a ``text`` column. Unless
an operator's docstring says otherwise, edge cases are handled as follows:

* Null text is treated as empty, and long texts are never truncated.
* A null ``doc_id`` is a valid id and sorts last.
* Duplicate input rows each produce their own output, with identical values.
* Empty input produces empty output.
* Extra columns never affect the result, regardless of name. Operators that return documents pass
  them through unchanged, and operators that return findings omit them.

No other part of the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
