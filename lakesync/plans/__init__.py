"""Plans over stored tables: runs, versioned storage, publishing, routers and table jobs."""
