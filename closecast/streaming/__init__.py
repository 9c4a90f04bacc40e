"""Streaming jobs that update their results incrementally. Each returns its stored result when it stops.

By default a job processes the available data and stops; with ``Follow`` it keeps polling for new files.
A later call with the same ``out_dir`` resumes from the checkpoint.

Rows may be duplicated or arbitrarily late and must not be dropped, so no watermarks are used. Long-lived state is
therefore kept in stored tables, whose scans are pruned by time, rather than in Spark's state store.
"""
