"""Reports and jobs, one function of ``(spark, tables_folder)`` each."""
