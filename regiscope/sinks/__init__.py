"""Writers: CSV exports and a versioned table store."""
