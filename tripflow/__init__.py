"""tripflow: a PySpark analytics library for taxi-trip data platforms.

Batch and streaming jobs over monthly trip files, lookups, a ride message topic,
paged API responses and document tables: staging, deduplication, star-schema
modelling, incremental table maintenance, data-quality checks, event-time windows,
regression models and document retrieval. Everything is expressed with DataFrames,
Spark SQL, Structured Streaming and MLlib so Catalyst plans the work.
"""

__version__ = "0.1.0"
