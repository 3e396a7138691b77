"""Text preprocessing for language models: extraction, filtering, deduplication and tokenization.

Every operator is a function on DataFrames. Documents have the columns `doc_id` and `text`. Each
row is a document, even if it is a duplicate or has a null id, and null text is treated as empty.
Extra columns may have any name: reports ignore them, and filters pass them through unchanged.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with the tasks, so it does not have to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
