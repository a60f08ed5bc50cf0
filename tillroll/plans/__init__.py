"""Jobs that read the input sheets from a folder and run the operators.

Each job is a function ``(spark, source_dir) -> DataFrame``; the folder holds the
two invoice-line sheets (and, for the model jobs, the metrics log).
"""
