"""DataFrame transformations and model fitting, independent of where tables are stored."""
