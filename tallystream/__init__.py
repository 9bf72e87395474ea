"""tallystream: text, web-log and event-stream counting on Spark DataFrames.

The package is organised by role:

* ``functions`` - column expressions (splitting, integer and IPv4 parsing, time parsing).
* ``sources``   - readers and writers: text folders, tables, JDBC, catalog tables, streams.
* ``operators`` - DataFrame-to-DataFrame transforms (word counts, visitors, range join, ...).
* ``streaming`` - Structured Streaming jobs built from the operators.
* ``plans``     - whole jobs over the project's tables, one function per report.

Every function takes DataFrames (or a session plus paths) and returns lazy DataFrames;
nothing is collected to the driver.
"""

__version__ = "0.1.0"
