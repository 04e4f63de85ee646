"""Financial and inventory metrics computed directly from line items, each counted exactly once."""
