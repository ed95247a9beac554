"""Column expressions shared by the jobs: exact money, hashed randomness, text and time."""
