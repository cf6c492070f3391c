"""Where results land: managed tables, versioned key-value and set stores, JDBC and Redis."""
