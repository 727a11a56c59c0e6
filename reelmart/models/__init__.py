"""The platform's DataFrame transformations, from raw pages to marts."""
