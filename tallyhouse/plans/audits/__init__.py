"""Audits that trace dropped, duplicated or split data in the summary back to the raw rows."""
