"""Domain jobs over DataFrames (photos, genes, cytometry, upserts) and their reference SQL."""
