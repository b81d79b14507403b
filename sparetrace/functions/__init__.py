"""Column expressions shared by the jobs: key validity, dates, geodesics."""
