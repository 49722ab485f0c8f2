"""budgetmart: budget-versus-actual reporting for field projects, on Spark.

Raw budget lines (one CSV file per project) and expense rows (one database
file per project) are corrected against a project registry, dated to
month-ends, converted to EUR from stored rate-service responses and joined
into a gold table, which is then published as a star schema or a long fact.

Layout:

* ``sources``   -- readers for the landing tables and for real landing folders
* ``functions`` -- column expressions (periods, amounts, calendar fields, rates)
* ``operators`` -- DataFrame -> DataFrame building blocks, one concern per module
* ``plans``     -- whole jobs over a tables folder, sinks and staged runs
* ``streaming`` -- Structured Streaming versions of the ingest and rate jobs
"""

__version__ = "0.1.0"
