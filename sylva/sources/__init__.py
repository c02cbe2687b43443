"""Sources and sinks: text folders and the four delivered line formats.

Every line reader works on a *lines table* with columns line_id, file_name,
line_no and line, so the same rules apply to a Parquet table of delivered
lines and to a text folder read with ``read_text_lines``.
"""
