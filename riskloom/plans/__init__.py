"""Jobs and reports that apply operators to warehouse tables.

Each is a function ``(spark, data_dir, out_dir=None, *, options)`` that returns a DataFrame and is also exposed as
a ``python -m riskloom`` subcommand. See ``Warehouse`` for details of the two directories.
"""
