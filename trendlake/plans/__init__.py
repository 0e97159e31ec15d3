"""Jobs that wire input tables, operators and writers together; each takes
``(spark, data_dir)`` or a lake and returns a DataFrame."""
