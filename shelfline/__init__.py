"""shelfline: product catalog and distributor price ETL on Spark.

Product feeds (JSON arrays) and distributor price lists (CSV) are validated,
typed and appended to raw tables, kept as type-2 slowly changing dimension
history, audited per load, and summarised in a catalog report.  Every step
is a DataFrame transformation; I/O lives only in ``sources``, ``tables`` and
``plans``.
"""

from shelfline.session import configure_session

__all__ = ["configure_session"]
