"""roadlake: a Spark-native lakehouse for fatal-crash records and state helmet laws.

Yearly crash archives and scraped law tables are staged as all-string files,
loaded incrementally into bronze tables and typed into analysis tables that
can be queried with DataFrames or Spark SQL.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Functions that run on executors (HTML and ZIP parsing, file writes) are
# shipped with their code, so executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
