"""DataFrame transformations. None of them modify a project's store."""
