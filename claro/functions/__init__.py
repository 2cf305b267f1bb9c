"""Column functions: numbers written as text, text folding, slugs and small text parsers."""
