"""Jobs of ``(spark, data_dir)`` built from the operators, one module per area."""
