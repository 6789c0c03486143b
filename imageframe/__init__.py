"""imageframe: cats-vs-dogs image analytics as Spark DataFrame jobs.

The package reads image listings and tar archives as tables, decodes and
preprocesses pixels inside Arrow-batched tasks, scores stored models, trains
small classifiers across the cluster and reports data-quality, accuracy and
throughput figures.  Every public query takes a SparkSession and the folder
holding the Parquet tables, and returns a DataFrame.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming", "session"]
