"""Incident and public-safety sensor analytics on Spark.

Batch side: clean theft-incident extracts, derive calendar and time-of-day
fields, and produce frequency, share, top-k, trend and chart-ready tables.

Stream side: encode and decode keyed JSON sensor messages, compute windowed
statistics with watermarks, pass on high-risk alerts, and keep per-sensor
state, over Kafka or a folder of message files.

Every operator is a lazy ``DataFrame -> DataFrame`` function built from
native Spark expressions, so Catalyst can prune, push down and pipeline it.
Report functions in ``sentinela.plans`` take a session and a table folder;
``python -m sentinela`` runs the batch report, the monitor and publishing.
"""
