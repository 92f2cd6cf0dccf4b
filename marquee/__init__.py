"""Marquee: analytics over a film and TV catalog, written as Spark jobs.

The catalog is one table of listings (``titles``) plus a change feed
(``title_changes``) and raw CSV export records (``export_records``).
Every analysis is a ``DataFrame -> DataFrame`` function built from Spark's
own column expressions, so Catalyst plans, prunes and pushes down the work.
"""

__all__ = ["schema", "session"]
