"""Text corpus preparation for language models: filtering, deduplication, mixing, tokenisation and search.

The operators take a DataFrame of documents with an integer ``doc_id`` and a ``text``; some also read
``lang`` or ``source``. Unless documented otherwise:

- null text is treated as empty, and texts are never truncated;
- a word is a run of characters other than ASCII whitespace;
- scoring and encoding operators return one row per input row, even for null or duplicate ids;
- extra columns are ignored, or passed through unchanged when the documents themselves are returned;
- empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need the third-party dependencies but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
