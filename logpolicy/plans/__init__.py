"""Jobs over a folder of raw tables: each takes ``(spark, root)`` and returns a DataFrame.

Jobs that the workflow persists (cleaned logs, example text, reports,
policies) also write their output under the session's checkpoint folder and
return the written table.
"""
