"""Named jobs over a shop folder: each takes (spark, shop_dir) and returns a DataFrame."""
