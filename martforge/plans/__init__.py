"""Jobs and reports: staging, star-schema builds, sales analytics, audit reports and checks.

Each module offers operators over DataFrames and, for every report, a ``*_from_tables``
entry that takes ``(spark, root)`` and reads the input tables under ``root``.
"""
