"""inkwell: publisher analytics on Apache Spark.

Turns a digital publisher's raw article, reader, page-view, subscription,
ad-booking, newsletter and paywall tables into typed staging views,
engagement and revenue marts, business metrics, dashboard datasets and
data-quality reports.  Every job is a composition of DataFrame operations
so that Catalyst plans it and the cluster runs it; nothing is computed on
the Spark driver.

Layout:
    functions/  column expressions (keys, money, ratios, calendar helpers)
    sources/    declared raw schemas, readers, CSV seed files, versioned tables
    operators/  reusable relational building blocks (quality tests, interval
                sweeps, key alignment, sessionisation, approximate statistics)
    plans/      the business models, metrics, dashboards, checks and builds
    streaming/  Structured Streaming versions of the incremental reports
"""

__version__ = "0.1.0"
