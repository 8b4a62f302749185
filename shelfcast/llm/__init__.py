"""Text corpus preparation for language-model training: filter, deduplicate, mix, tokenize and pack.

Operators take DataFrames with a long ``doc_id`` and a string ``text`` and return DataFrames. A *word* is a
sequence of characters delimited by ASCII whitespace. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors need only this package's dependencies, not the package itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
