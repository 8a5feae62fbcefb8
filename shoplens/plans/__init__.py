"""The analytics jobs.  Every public job takes ``(spark, root)`` where ``root`` is the folder that
holds the input tables, and returns a DataFrame; jobs with outputs write them first and return
what they wrote, read back."""
