"""shoplens: e-commerce and clickstream analytics as Spark DataFrame jobs.

The package is organised as

* ``sources``   - declared schemas, table readers and parsers for raw logs and change feeds,
                  plus the file, catalog, JDBC and key-value I/O jobs;
* ``functions`` - column-expression helpers built only from Spark built-ins;
* ``operators`` - reusable DataFrame -> DataFrame operators (rankings, sliding windows,
                  skew-safe ordered scans, interval joins, graph iterations, versioned cells);
* ``plans``     - the analytics jobs themselves, one function per report, each taking a
                  SparkSession and the folder that holds the input tables;
* ``streaming`` - Structured Streaming forms of the jobs that keep state or stored tables.
"""

__version__ = "0.1.0"
