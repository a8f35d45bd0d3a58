"""Writers for text files and for tables maintained by streaming jobs."""
