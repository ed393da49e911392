"""Jobs: each function takes (spark, data_dir), runs one job over the input
tables in `data_dir` and returns its result DataFrame.  Side outputs go below
the workspace folder (see `pavemap.plans.workspace`)."""
