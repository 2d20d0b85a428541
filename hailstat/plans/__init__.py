"""Named analyses over the ride-hailing tables; each takes (spark, data_dir) and returns a DataFrame."""
