"""The analytics jobs.  Each public job takes ``(spark, tables_dir)`` and
returns a lazy DataFrame; the ``*_from_*`` helpers take DataFrames so they can
be reused on other sources and in tests."""
