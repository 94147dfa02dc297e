"""Jobs and reports over the staged tables, each a function of (spark, tables_dir).

``tables_dir`` is a folder holding one ``<name>.parquet`` per table. Jobs that
write take their output folders as arguments, or make a fresh folder under
the session's shared root when none is given.
"""
