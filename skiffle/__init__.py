"""skiffle: batch and streaming analytics jobs written as PySpark DataFrame functions.

The package is organised by layer:

* ``functions`` - column expressions (names, moves, labels, hashing).
* ``operators`` - reusable DataFrame-to-DataFrame building blocks.
* ``sources`` - typed readers and writers (CSV, tables, JDBC).
* ``models`` - logistic regression, folds, metrics and validation.
* ``plans`` - the end-to-end jobs for each dataset.
* ``streaming`` - Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
