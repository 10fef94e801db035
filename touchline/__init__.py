"""touchline: first-touch attribution of sales options to web appointments, on Spark.

The package links each sales option (a quote that may become an order) to the
earliest web appointment that shares its e-mail address or phone number within a
calendar-month lookback before the order, and builds the reports, data-quality
profiles, run-log metrics and refresh jobs around that link.

Layout:

* ``sources``   - typed readers for the option, appointment and transcript tables,
                  partitioned JDBC extracts, staged snapshots and the CSV sink.
* ``functions`` - column expressions: strict casts, UTC dates, key cleaning,
                  lookback windows.
* ``operators`` - reusable DataFrame operators: the either-key join, ranking,
                  first touch with ties, connected components.
* ``plans``     - end-to-end queries and jobs built from the operators.
* ``streaming`` - Structured Streaming versions of the report and monitors.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
