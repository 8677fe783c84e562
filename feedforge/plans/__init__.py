"""Jobs over the feed tables, each a function of (spark, data folder) returning a DataFrame."""
