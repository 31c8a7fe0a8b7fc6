"""Generic DataFrame transformations, parameterised by column name and free of fund-specific logic."""
