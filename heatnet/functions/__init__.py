"""Column expressions: geometry on point arrays, reprojection, text cleanup."""
