"""Jobs over a folder of landed tables: each ``name(spark, base)`` returns one result."""
