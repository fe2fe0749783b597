"""anemo: Spark jobs that turn wind-plant telemetry and metered energy into hourly yield forecasts.

Sub-packages:

- ``sources``   readers with declared schemas, workbook decoding, the forecast CSV sink
- ``functions`` column expressions (time zones, calendar and direction features, parity)
- ``operators`` keyed ``DataFrame -> DataFrame`` building blocks (resolution, sequences,
                as-of joins, quantiles, spines, runs, encodings)
- ``plans``     the jobs: ingestion, reports, features, training, forecasting, incremental merges
- ``streaming`` Structured Streaming versions of the ingestion jobs
"""

__version__ = "0.1.0"
