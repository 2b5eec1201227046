"""Reports over the warehouse and over the landed extracts."""
