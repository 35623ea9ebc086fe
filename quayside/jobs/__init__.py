"""Jobs that load, update and report on the warehouse.

Every load is safe to rerun: it writes dimensions first, then facts, and its audit log entry last.
"""

from pyspark.sql import DataFrame

# A job's report sections by name. They are evaluated lazily, so unused sections are never computed.
Report = dict[str, DataFrame]
