"""claro: open-data analytics on Spark — landed API pages, all-text bases, paging diagnosis, profiles and sums."""
