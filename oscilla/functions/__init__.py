"""Column-level expressions shared by every operator."""
