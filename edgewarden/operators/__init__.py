"""Single-pass DataFrame transformations for stores and graphs."""
