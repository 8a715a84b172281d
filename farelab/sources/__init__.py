"""Table access, files, the catalog and the job workspace."""
