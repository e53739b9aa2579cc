"""Sources: landed tables, the station registry and the remote API fetch."""
