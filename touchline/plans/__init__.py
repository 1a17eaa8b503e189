"""Runnable queries and jobs. Every public function takes ``(spark, tables_dir)``: it reads the tables under
``tables_dir`` and returns a DataFrame; jobs also write their tables under the session's shared folder."""
