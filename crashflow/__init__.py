"""Road-accident warehouse and analytics on Spark.

Loads nested GeoJSON accident feeds, a province NDJSON feed and a
delimited road-site list; keeps the current version of every accident;
builds staging, ODS, star schema and mart layers with checked keys;
trains an injury-severity classifier with Spark MLlib; and computes the
analyses the dashboards and camera studies read.
"""
