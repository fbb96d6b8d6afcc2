"""wardflow: hospital capacity and resource analytics on Apache Spark.

Reports, audits, bulk validated changes, reactive rules and streaming jobs over a
hospital network's operational tables (hospital, ward, bed, doctor, patient,
admission, resource catalog, inventory, notification, users) and its two feeds
(stock movements and the service request log).  Every operator is a function of
DataFrames that returns DataFrames; nothing is collected to the driver.
"""

import sys

from pyspark import cloudpickle

# Python functions that run on executors (the ordered folds and stateful stream
# handlers) are shipped by value, so executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

from wardflow.sources.tables import Tables, load_tables

__all__ = ["Tables", "load_tables"]
