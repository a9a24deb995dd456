"""Column expressions for time, exact rounding, trip categories, grid cells and validation rules."""
