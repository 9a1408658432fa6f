"""Column expressions shared by the jobs: parsing, hashing, exact money and bands."""
