"""quayside: container-event analytics for a port, built on Spark DataFrames.

The library turns the container event topic (vessel arrival through customs to
delivery) into typed events, per-event features, KPI tables, control-tower
figures and lifecycle audits.  Every operator is a pure DataFrame -> DataFrame
(or Column -> Column) function shared by batch and Structured Streaming jobs.

Layout:
  quayside.model       schemas and domain constants
  quayside.session     session settings and the shared working folder
  quayside.functions   column expressions (features, scores, rounding, time)
  quayside.sources     topic envelopes, parsing, movement exports, sinks
  quayside.operators   KPI tables, reports, control tower, lifecycle, quality
  quayside.plans       runnable batch jobs taking (spark, data_dir)
  quayside.streaming   Structured Streaming jobs
"""

__version__ = "0.1.0"
