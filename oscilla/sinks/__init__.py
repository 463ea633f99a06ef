"""Writers: versioned tables with atomic publication, keyed upserts, CSV export."""
