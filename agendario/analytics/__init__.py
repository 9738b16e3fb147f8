"""Reports over the stored logs and the catalog, implemented as DataFrame transformations."""
