"""Schema, validation rules, cleaning, loading and reports for the quarterly AI-adoption survey."""
