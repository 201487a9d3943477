"""shopstream: user-behaviour analytics for a web shop, written as Spark DataFrame jobs.

The package turns seven raw event feeds (item clicks, web-server logs, ad clicks,
login attempts, order life-cycle events, payment receipts and app-marketing events)
into trending rankings, traffic counts, fraud and security alerts, order timeout
reports and payment reconciliation, in batch and as Structured Streaming jobs.

Layout:
  sources/    fixed-schema readers with quarantine, the log-line parser, sinks
  functions/  column expressions: event time, durations, hashing, text reports
  operators/  DataFrame -> DataFrame operators (filters, windows, rankings, rules)
  plans/      end-to-end queries over a folder of feed tables
  streaming/  micro-batch versions of the live jobs
"""

__version__ = "0.1.0"
