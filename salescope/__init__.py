"""salescope: commerce analytics on Spark.

Daily, weekly and monthly brand KPIs, drop alerts, product and channel
rankings, competitor price and rank tracking, advertising efficiency and
budget allocation, search-trend correlation and peak detection, A/B test
statistics, a revenue model and rule-based recommendations, written as lazy
DataFrame functions.

Layout:

* ``salescope.sources``    typed table scans and parsers of stored payloads
* ``salescope.functions``  column expressions (ratios, rounding, p-values)
* ``salescope.operators``  DataFrame -> DataFrame analytics
* ``salescope.plans``      jobs that read tables, run operators and write
* ``salescope.streaming``  incremental versions of the loads and alerts
"""

__version__ = "0.1.0"
