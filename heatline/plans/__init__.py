"""Jobs: each function takes a SparkSession and a data folder holding the
stored tables, and returns the job's result as a DataFrame.  Jobs that must
also write (snapshots, quarantine, exports, streams) write under the shared
folder named by ``spark.checkpoint.dir`` and return what they stored."""
