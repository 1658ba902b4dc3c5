"""pagerake: paginated HTTP APIs as Spark tables and streams, and the jobs that
keep landed API data clean.

* ``spark.read.format("rest_api")`` / ``spark.readStream.format("rest_api")``
  read an API described by a request spec (after :func:`register`).
* :func:`fetch_pages` runs one page chain per row of a request table.
* :func:`parse_records` turns landed pages into typed rows.
* :mod:`pagerake.plans` holds the jobs over landed tables (pages, attempts,
  request table, spec files); :mod:`pagerake.streaming` the streaming ones.
"""

from .fetch import FetchError
from .functions.records import parse_records
from .operators.fetch_pages import fetch_pages
from .session import register, work_dir
from .spec import Spec, SpecError, load_spec

__all__ = ["FetchError", "Spec", "SpecError", "fetch_pages", "load_spec", "parse_records", "register", "work_dir"]
