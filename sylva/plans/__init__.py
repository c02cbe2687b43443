"""Whole jobs and reports over the survey tables.

Each public function here takes ``(spark, data_dir)``, reads the tables it
needs from ``data_dir`` and returns the result as a DataFrame.  Steps that
store tables (samples, predictions, models, score rows) write under a fresh
folder in the session's shared checkpoint folder.
"""
