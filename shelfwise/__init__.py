"""Product-catalogue and review analytics on PySpark.

``plans`` and ``streaming`` contain the jobs, which take paths. They are composed from ``operators`` and ``models``
(DataFrame in, DataFrame out), ``functions`` (column expressions) and ``sources`` (readers and writers).
"""

from shelfwise.session import build_session
from shelfwise.sources.catalog import Catalog, read_catalog, read_table, write_catalog
from shelfwise.sources.store import Store

__all__ = [
    "Catalog",
    "Store",
    "build_session",
    "read_catalog",
    "read_table",
    "write_catalog",
]
