"""Operators that turn crawled text into training data for language models.

Each module is one operator over a ``documents``-like table (``doc_id, text, lang, source,
n_chars``) or a table of its own (pages, embeddings, conversations). Nothing else in the
library imports this subpackage.
"""

import sys

from pyspark import cloudpickle

# Functions that run on the executors travel there with the job, so a cluster needs only
# numpy and the tokenizer library installed, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
