"""Jobs: each public function takes (spark, folder) where ``folder`` holds the input
tables as ``<name>.parquet``, runs one job of the pipeline and returns its result
as a DataFrame (read back from the table it wrote, where the job writes one)."""
