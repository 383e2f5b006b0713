"""Preparing text for language-model training: filters, deduplication, scoring, search, tokens.

Every operator takes DataFrames and returns a DataFrame. `jobs` holds ready-to-run jobs
over a folder of tables; the other modules hold one operator each, and `text`, `words` and
`shared` what they have in common.
"""

import sys

from pyspark import cloudpickle

# Functions that run on executors travel with the job; executors need not have this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
