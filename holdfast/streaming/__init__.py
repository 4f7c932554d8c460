"""Streaming jobs. Each reads new files from a table's directory and writes its results to ``out_dir``.

Without ``every``, a job processes all available data and returns the stored result; a rerun with the
same ``out_dir`` resumes where it stopped. With a trigger interval in ``every``, such as '1 minute', it keeps running.
Results are independent of arrival order, micro-batch boundaries and restarts.
"""
