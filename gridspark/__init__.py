"""gridspark: power-grid and smart-meter analytics on Apache Spark.

The library stages raw grid, weather and meter tables, builds the strain,
demand and meter-health marts, runs the data checks that gate publishing,
ingests grid feeds and weather documents, and keeps streaming tables current.

Layout:
    functions/   Column expressions (time buckets, ratios, levels, keys).
    sources/     Table scans, feed and document readers, and sinks.
    operators/   Reusable DataFrame operators (resampling, as-of pairing,
                 interval joins, sessionizing, exact quantiles, checks).
    plans/       The jobs: staging, marts, reports, checks, ingest, storage.
    streaming/   Structured Streaming jobs over arriving files.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
