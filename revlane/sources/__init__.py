"""Reading and writing tables: typed Parquet inputs, CSV booking exports, sinks."""
