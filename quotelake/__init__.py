"""quotelake: market-quote analytics on Spark.

The package ingests landed snapshots of crypto-asset quotes and USD->ARS
exchange-rate responses, normalises them to exact decimals, maintains a small
star schema (staging, asset and currency dimensions, quote, rate and tier
facts) and answers analytical questions over the whole history.

Layout:

* ``functions``  -- Column -> Column scalar expressions (numbers, text, time, tiers)
* ``sources``    -- reading landed tables and raw feed payloads, CSV/JDBC export,
                    a live HTTP data source
* ``operators``  -- DataFrame -> DataFrame building blocks (dedup, history scans,
                    nearest-rate join, tier aggregation, FX batch validation)
* ``plans``      -- jobs over a data folder: reports, landing, warehouse tables,
                    collector runs and backfills
* ``streaming``  -- Structured Streaming versions of the collector jobs
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
