"""Named jobs: each reads tables from a folder, runs operators and returns a DataFrame.

Every function takes (spark, folder), where the folder holds one parquet file per
table (`transfers.parquet`, `accounts.parquet`, ...).
"""
