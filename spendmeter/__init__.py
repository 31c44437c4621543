"""spendmeter: price metered cloud usage against pre-paid spend contracts, on Spark.

``operators.pricing.priced_usage`` prices usage rows; ``plans.reports``, ``plans.curve`` and ``plans.approx`` build
reports from the priced rows; ``plans.runs`` runs each report over a folder of tables; ``plans.jobs``,
``plans.incremental`` and ``streaming.usage_stream`` write and maintain tables.
"""

__version__ = "0.1.0"
