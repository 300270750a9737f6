"""Order-fulfilment analytics on Spark.

Turns raw marketplace exports (orders, items, payments, reviews, customers,
sellers, products, postcode points, category names) into a quality-checked
star schema with one row per delivered order, and answers the questions a
logistics and customer-experience team asks of it: where and why deliveries
are late, how lateness drives bad reviews, and how much revenue is at risk.

Sub-packages:

* ``sources``   – declared raw schemas, readers, and a versioned warehouse.
* ``functions`` – ``Column -> Column`` building blocks (exact rounding, dates,
  distance, bands, labels, statistical tails).
* ``operators`` – ``DataFrame -> DataFrame`` building blocks (staging,
  per-order summaries, distributed ranks, histograms, quantiles).
* ``plans``     – the user-facing jobs: fact and dimensions, business reports,
  dashboard measures, profiling, hypothesis tests, refresh.
* ``streaming`` – Structured Streaming versions of the fact and daily KPIs.
"""

__version__ = "0.1.0"
