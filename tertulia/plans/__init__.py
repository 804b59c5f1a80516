"""Load plans that validate, clean and merge extracted rows into the warehouse."""
