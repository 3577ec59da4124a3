"""Reading and writing: explicit table schemas, Parquet tables of a data folder,
delimited text, and binary polygon layers."""
