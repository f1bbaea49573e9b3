"""Browse, search, profile and export the raw metadata files in the upload area."""
