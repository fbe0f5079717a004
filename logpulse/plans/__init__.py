"""Ready-made jobs: ``job(spark, data_dir) -> DataFrame``.

Each job reads the standard tables below ``data_dir`` (see
:mod:`logpulse.sources.tables`) and returns a lazy DataFrame; nothing is
collected. Jobs that write files put them below the session's shared
checkpoint folder.
"""
