"""Distributed descriptive statistics, hypothesis tests, feature preparation,
model training and evaluation over Spark DataFrames.

Every analysis is a function from DataFrame to DataFrame. Input rows stay on
the executors; only aggregated results, model parameters and label
dictionaries ever reach the Spark driver.

Layout:

* ``functions``  - column expressions shared by many analyses (NaN handling,
  repeatable hash sampling, p-value columns, calendar features).
* ``operators``  - the analyses themselves: descriptive statistics,
  hypothesis tests, row operations, data-quality checks, evaluation metrics,
  clustering and supervised models.
* ``sources``    - table and CSV readers, the scratch-folder helper, and
  idempotent ingest of delivered CSV files.
* ``streaming``  - Structured Streaming jobs over arriving event and
  measurement rows.
* ``plans``      - ready-made jobs over the measurement, event-log and
  customer-activity tables, one function per report.
"""

__version__ = "0.1.0"
