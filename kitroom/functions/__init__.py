"""Column expressions that trigger no Spark jobs and depend only on the current row or group.

Most take column names and use Spark SQL strings, so each is built in a single JVM call. This
matters for streaming queries, which are replanned for every micro-batch.
"""
