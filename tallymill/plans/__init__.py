"""Reports for each subject area, implemented as DataFrame transformations."""
