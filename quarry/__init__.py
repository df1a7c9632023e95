"""quarry: a Spark-native store and search engine for scholarly articles.

The library cleans raw article records, cuts them into chunks at sentence
ends, embeds the chunks with a pluggable encoder and keeps the stored tables
current through keyed reloads.  It answers whole tables of queries by vector
similarity (exact or through an inverted-file cell index), by full-text
matching with cover-density ranking, or by a weighted blend of the two.

Every operator takes and returns DataFrames; indexes are ordinary Parquet
tables.  Job functions in :mod:`quarry.plans.jobs` read the stored tables from
a folder and return the result of one job.
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Ship the library's functions to Python workers by value, so executors need
# no installed copy of the package.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
