"""Reading and writing tables, model bundles and the versioned keyed snapshot."""
