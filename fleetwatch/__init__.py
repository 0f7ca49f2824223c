"""Availability and range-quality monitoring of sensor-fleet telemetry on Spark.

The package works out which data should have arrived (catalogs joined to deployments),
checks the readings that did arrive against their valid ranges, and reports daily
availability and alert tables of new, ongoing, resumed and explained outages.
"""

__version__ = "0.1.0"
