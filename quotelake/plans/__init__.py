"""Jobs over a folder of landed tables.

Every job takes the session and the folder holding the landed Parquet tables
(``quote_snapshots``, ``quote_pages``, ``fx_responses``, ``run_log``) and
returns a DataFrame; jobs that maintain warehouse tables write them under the
session's work folder (see ``quotelake.session``) and return what they read
back.
"""
