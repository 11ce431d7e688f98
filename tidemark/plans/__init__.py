"""Named jobs over the workload's tables; each takes (spark, base_dir)."""
