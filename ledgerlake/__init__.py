"""ledgerlake: a Spark-native market-data warehouse and analytics library.

Landed vendor data (daily bars, raw API payloads, filing pages, reference
catalogs, questions and stored chunk vectors) is parsed, checked, conformed
and merged into a Parquet star schema, then queried with DataFrame plans:
price and series analytics, data-quality audits, filing text mining and
vector retrieval. Every public query takes ``(spark, data_dir, **params)``
and returns a lazy DataFrame.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
