"""Business reports on brands, vendors, order sizes and inventory, built from the summary."""
