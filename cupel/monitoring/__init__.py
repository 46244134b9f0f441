"""Platform monitoring reports: load volumes, SLAs, topic health and reconciliation."""
