"""Streaming jobs that incrementally update stored tables as new files arrive.

Rows may arrive months late and must still be processed, so no watermark could safely evict Spark's
built-in streaming state. State is kept in stored tables instead, clustered by time and student,
and each micro-batch reads only the days and students that it affects.
"""
