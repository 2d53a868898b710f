"""Feature store jobs for the offline table, online table and feature catalog."""
