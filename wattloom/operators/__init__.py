"""Lazy DataFrame transformations. None of them reads from storage or depends on the current time."""
