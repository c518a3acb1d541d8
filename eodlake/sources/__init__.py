"""Table readers, versioned snapshots, CSV export and vendor line parsing."""
