"""Operators that prepare text for training language models.

Filtering: `quality`, `toxicity`, `language`, `licenses` and `decontamination`. Deduplication: `near_duplicates`
for documents, `embeddings` for vectors and `periodic_runs` for repetition within a document.
Formats: `web_archives`, `chat`, `bpe` and `vector_codes`. `mixing` weights the data sources.
`queries` applies each operator to a directory of tables.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need NumPy and PyArrow installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
