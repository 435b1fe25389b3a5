"""Readers of the bank's feeds: Parquet feed folders and ';'-separated text files."""
