"""DataFrame transformations. By convention, `raw` holds uncleaned rows and `trips` holds cleaned rows."""
