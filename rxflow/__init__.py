"""rxflow: prescription-claims analytics on Apache Spark.

The library loads a raw prescription fact (Parquet deliveries and CSV text deliveries) and a
city dimension, cleans both, profiles their quality and builds the claims reports: activity
per city and the top prescribers per state, plus a family of summary, ranking and data-quality
reports over the same cleaned fact.

Layout:

* ``functions``  - column expressions (parsing, name building, ZIP counting, missing tests).
* ``operators``  - DataFrame-to-DataFrame steps (cleaning, imputation, ranking, profiling).
* ``sources``    - readers: tables, staging listings, CSV line parsing and quarantine.
* ``plans``      - the queries: each binds operators to the input tables of a data folder.
* ``streaming``  - Structured Streaming versions of ingestion and the reports.
"""

__version__ = "0.1.0"
