"""Jobs over tables on disk: each query function takes (spark, tables_dir) and returns a lazy DataFrame;
each ``run_*`` job also checks its input, writes its outputs and returns its reports."""
