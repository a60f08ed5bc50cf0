"""tillroll: retail invoice-line analytics on Apache Spark.

Cleans a raw invoice-line log, answers the standard business questions,
builds leak-free time-series and customer features, trains forecasting,
segmentation, churn and price models with MLlib, computes item-to-item
recommendations and publishes validated dashboard documents.  Every step is a
function from DataFrames to DataFrames; the jobs in ``tillroll.plans`` wire
them to the input sheets.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
