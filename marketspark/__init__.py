"""Spark-native engine for daily market data.

Cleans landed vendor price bars and published macro indicators, derives
technical and lagged macro features, runs stationarity, causality,
volatility and forecasting models, trains and explains return predictors
under walk-forward validation, and reports anomalies, model scores and
current signals.

Every operator takes and returns Spark DataFrames and handles all series in
one distributed job: the unit of parallel work is a ticker, an indicator, a
pair, a basket or a (series, fold) combination, never a driver-side loop.

Layout
------
``sources``    declared-schema readers for the landed tables and stores
``operators``  DataFrame -> DataFrame building blocks
``functions``  column helpers and the NumPy kernels run inside grouped tasks
``plans``      named queries and batch jobs over a folder of tables
``streaming``  Structured Streaming ingestion and alerting
"""

__version__ = "0.1.0"
