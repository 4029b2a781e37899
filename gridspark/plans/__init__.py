"""The jobs. Each module holds DataFrame-to-DataFrame builders and, named
after the job, an entry point ``job(spark, root)`` that reads the landed
tables under ``root`` and returns the job's result."""
