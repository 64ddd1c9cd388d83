"""Reading and writing: extracts (CSV and Parquet with declared schemas), map
regions (GeoJSON), versioned stored tables and JSON records."""
