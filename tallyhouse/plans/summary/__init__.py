"""Aggregate raw line items into the stored vendor and product summary used by all reports."""
