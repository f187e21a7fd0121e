"""Jobs: each turns raw feeds into one result, built from the operators."""
