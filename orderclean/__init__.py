"""orderclean: Spark jobs that audit, repair and validate retail order data.

The package is organised by role:

* ``sources``    - typed table readers, the SQL-dump reader, catalog and checked writes
* ``functions``  - column expressions shared by the jobs (text keys, repeatable draws, windows)
* ``operators``  - the audits, reconciliations, repairs and scorecards as DataFrame functions
* ``plans``      - jobs bound to the eight retail tables, one function per named job
* ``streaming``  - incremental versions of the de-duplication, audit, reconciliation and dump load
"""

__all__ = ["schema", "session"]
