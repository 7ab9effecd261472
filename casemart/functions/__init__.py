"""Column expressions shared by the plans. All are built from native Spark functions."""
