"""Operators that turn raw pages and documents into training data. The rest of the library does not depend on them."""
