"""General-purpose DataFrame operators that never load a whole table or group into one process."""
