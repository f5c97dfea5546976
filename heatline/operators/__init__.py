"""DataFrame -> DataFrame operators.  They take and return DataFrames, read no
files and start no jobs, so batch jobs and stream micro-batches share them."""
