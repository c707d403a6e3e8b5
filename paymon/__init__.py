"""paymon: payment-transaction monitoring and anomaly detection on Apache Spark.

The library turns per-minute payment outcome counts and authorization-code
counts into features, scores minutes with z-score rules blended with an
isolation forest and with a four-model outlier ensemble, routes alerts to an
outbox, and answers the operational reports built on the scored minutes.

Every operator is a function from DataFrames to DataFrames; jobs in
``paymon.plans`` wire them to the stored tables.
"""

__version__ = "0.1.0"
